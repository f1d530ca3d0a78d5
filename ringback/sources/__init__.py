"""Data sources and sinks: Parquet folders, databases and bulk-load files."""
