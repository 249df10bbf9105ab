"""Preparation of language-model training data: filtering, deduplication, tokens, formats."""
