"""Reports on filings: index entries, and the facts that each filing reports."""
