"""Writers for the ingest tables: sliced Parquet tables, the versioned
device table, and a JDBC table."""
