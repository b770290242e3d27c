"""Jobs over the raw feed of posts."""
