"""Data sources: release files, the archive of raw release lines, and Parquet tables."""
