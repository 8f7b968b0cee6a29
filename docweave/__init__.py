"""Nested single views of a normalised database and its change feed, on Spark."""
