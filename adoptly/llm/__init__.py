"""Corpus operators for language-model training data: dedup, filtering, extraction, encoding and sharding."""
