"""Readers and writers: input tables, the post feed, message topics and the store."""
