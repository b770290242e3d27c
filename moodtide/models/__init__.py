"""Sentence models, their training and evaluation jobs, and keyword volume models."""
