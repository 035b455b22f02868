"""Preparing training data for language models: sharding, filtering, deduplication, tokens, search."""
