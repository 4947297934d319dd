"""Data quality checks for typed tables whose storage layer enforces no constraints."""
