"""Build a data directory from the datasets' published source files."""
