"""Pack tokenised documents into as few training sequences as possible."""
