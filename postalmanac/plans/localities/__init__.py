"""Traverse the municipality, subdivision and village hierarchy at any depth, even if malformed."""
