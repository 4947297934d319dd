"""Atomically load a release from its files into a warehouse or database."""
