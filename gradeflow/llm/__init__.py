"""Preparing text corpora for training: deduplication, filtering, tokens and formats."""
