"""Jobs that ingest delivered company and filing files into a warehouse."""
