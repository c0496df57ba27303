"""Movie ratings and the movie catalogue."""
