"""Relational operators: nesting, change application, interval and flat joins."""
