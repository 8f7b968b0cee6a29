"""Column-level helpers: the array aggregate and document encoders."""
