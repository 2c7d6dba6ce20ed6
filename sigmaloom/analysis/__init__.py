"""Reports and additional control charts built on prepared readings, limits and alerts."""
