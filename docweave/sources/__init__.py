"""Readers: exported tables, the change feed, CSV and JSON record files."""
