"""General-purpose DataFrame operators designed to tolerate key skew."""
