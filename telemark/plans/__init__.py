"""Multi-table plans: the ingest job over a stored table and its repair runs."""
