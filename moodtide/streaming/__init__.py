"""Long-running Structured Streaming services. All can resume after a shutdown or crash."""
