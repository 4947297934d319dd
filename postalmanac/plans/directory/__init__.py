"""The unified directory: six address sources combined into one row per postal code."""
