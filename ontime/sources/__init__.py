"""Scans and sinks: Parquet table folders, typed CSV, the snapshot store and run log."""
