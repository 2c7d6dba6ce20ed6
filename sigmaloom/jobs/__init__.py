"""Batch jobs that write tables. All are idempotent, so reruns do not create duplicates."""
