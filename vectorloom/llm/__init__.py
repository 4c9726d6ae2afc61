"""Operators that prepare text for training language models: cleaning, near-duplicate
removal, mixing, tokenising, archives, sharding and vector search."""
