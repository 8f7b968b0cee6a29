"""Structured Streaming jobs: view maintenance and windowed feed statistics."""
