"""Streaming jobs. Each streams its input tables until all available data is processed."""
