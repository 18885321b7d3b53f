"""Preparation of text corpora for language-model training: tokens, filters, deduplication, privacy, packing."""
