"""Preparing text corpora for language models: deduplication, filtering, scoring, mixing, packing."""
