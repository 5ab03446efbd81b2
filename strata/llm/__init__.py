"""Operators that prepare text corpora for training language models:
filtering, deduplication, tokenised output, packing, scoring and search."""
