"""Preparing text documents for training language models: cleaning, deduplication, packing, sharding."""
