"""Operators for building language-model training corpora: filtering,
near-duplicate removal, tokenization, packing, archives and sharding."""
