"""Operators for preparing language-model training data: cleaning, deduplication, scoring and tokens."""
