"""Data sinks: a versioned Parquet warehouse, a database, and shared scratch storage."""
