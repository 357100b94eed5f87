"""Prepare text corpora for language model training: filtering, deduplication, scoring, tokenization and packing."""
