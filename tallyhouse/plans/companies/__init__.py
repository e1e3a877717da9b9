"""Reports on the company table, and on how it links to prices and filers."""
