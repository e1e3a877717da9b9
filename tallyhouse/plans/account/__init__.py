"""Reports on the account's system logs: table changes, query history and access."""

from datetime import datetime

# Default reference timestamp that the reports use as the current time.
REPORT_TIME = datetime(2025, 4, 1)
