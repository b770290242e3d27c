"""Batch jobs over the log of scored messages."""
