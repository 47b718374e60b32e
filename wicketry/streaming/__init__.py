"""streaming layer of wicketry."""
