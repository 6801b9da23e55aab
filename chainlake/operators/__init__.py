"""DataFrame operators, grouped by the part of the dataflow they serve."""
