"""General-purpose DataFrame operators not built into Spark, all robust to heavy key skew."""
