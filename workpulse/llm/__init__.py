"""Preparing text for language-model training: filtering, deduplication, search, tokens, packing."""
