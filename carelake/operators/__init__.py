"""General-purpose DataFrame operators that handle key skew while returning exact results."""
