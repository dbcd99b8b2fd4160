"""Preparing text corpora for language-model training: duplicates, quality, tokens, packing, shards."""
