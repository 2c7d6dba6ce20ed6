"""Sources and sinks: CSV logs, JSON records, archives, limits files, alerts and job-managed tables."""
