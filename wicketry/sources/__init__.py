"""sources layer of wicketry."""
