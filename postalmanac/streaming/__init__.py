"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame from any source and returns the running query. The resulting
tables are unaffected by batch boundaries, out-of-order or duplicate input, and restarts.
"""
