"""Jobs that create, serve and maintain the stored tables."""
