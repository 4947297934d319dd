"""Postal code lookups and lookup traffic reports."""
