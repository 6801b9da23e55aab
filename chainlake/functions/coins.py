"""Coin-type keys: the same coin can be written with or without '0x' and
with a zero-padded package address.  Every join on a coin type goes
through canonical_coin first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_hex_prefix(c) -> Column:
    """Prefix '0x' to non-empty text that lacks it."""
    return F.regexp_replace(_col(c), r"^(?!0x)(?=[\s\S])", "0x")


def canonical_coin(c) -> Column:
    """'0x' added when missing, then leading zeros of the package address
    removed when the part before the first '::' is '0x' and hex digits
    (all zeros leave '0x0').  Case, spacing and type arguments are left as
    they are.  Written as two regular-expression rewrites so the input
    expression is evaluated once."""
    return F.regexp_replace(with_hex_prefix(c), r"^0x0*([0-9a-fA-F]+)(?=::|$)", "0x$1")
