"""Whole jobs over a lake root: each takes (spark, root) and returns a
DataFrame, reading the lake's tables and composing the operators."""
