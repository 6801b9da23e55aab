"""Readers and writers: the lake's tables, archives, exports and sinks."""

from chainlake.sources.tables import Lake

__all__ = ["Lake"]
