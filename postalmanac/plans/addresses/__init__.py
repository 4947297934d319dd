"""Validate, enrich and correct manually entered addresses using the postal directory."""
