"""Preparing text for training language models: archives, deduplication,
personal data, quality, tokenization and packing."""
