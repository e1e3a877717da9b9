"""Versioned Parquet tables and the jobs that rely on their snapshot history."""
