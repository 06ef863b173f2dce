"""Operators for preparing language-model training data: deduplication, filtering, scoring and mixing."""
