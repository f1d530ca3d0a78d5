"""Column-level cleaning functions implemented entirely with built-in Spark expressions."""
