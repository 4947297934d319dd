"""File inspection, data quality checks and change tracking for archived releases."""
