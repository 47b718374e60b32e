"""functions layer of wicketry."""
