"""Structured Streaming jobs: live billboard, play archive, catalog sync, OLAP append."""
