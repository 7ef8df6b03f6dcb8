"""DataFrame transformations that process multiple studies at once, each independently."""
