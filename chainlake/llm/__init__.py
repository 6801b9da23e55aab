"""Operators for building language-model training corpora: near-duplicate
groups, quality and toxicity scores, benchmark decontamination, private data
replacement, packing, token accounting, vector search, web archive derivatives
and shard placement."""
