"""Reports over the stored minute-level history."""
