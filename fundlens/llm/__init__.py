"""Preparation of training text at scale: filters, near-duplicates, packing, shards and token files."""
