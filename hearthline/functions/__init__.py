"""Column functions for cleaning and validating feed text."""
