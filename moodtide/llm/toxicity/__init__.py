"""Toxicity scoring with a weighted lexicon that handles obfuscated spellings."""
