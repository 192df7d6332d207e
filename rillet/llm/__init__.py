"""Preparation of language-model training data: filtering, near-duplicates, tokenizing, archives."""
