"""Preparing text for language-model training: scoring, filtering, deduplication, search, tokenising and packing."""
