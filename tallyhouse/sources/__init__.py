"""Data ingestion: Parquet tables, staged CSV and JSON files, and typed views of documents."""
