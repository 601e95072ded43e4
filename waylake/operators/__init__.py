"""General-purpose DataFrame operators that maintain parallelism under heavy key skew."""
