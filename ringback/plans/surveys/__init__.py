"""Customer responses to the household surveys."""
