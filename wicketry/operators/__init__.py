"""operators layer of wicketry."""
