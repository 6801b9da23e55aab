"""Dimension tables (tokens, pools) keyed for joins, and a size-checked
broadcast for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import canonical_coin

# Dimensions at or under this many rows are broadcast; larger ones take a
# shuffle join.  Tokens and pools are a few thousand rows on a real chain.
BROADCAST_MAX_ROWS = 2_000_000


_COUNTS: dict[tuple[int, int], int] = {}


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension only after counting it; beyond the bound the
    join falls back to a shuffle (and adaptive execution may still pick a
    broadcast at run time from real sizes).  Counts are remembered per
    session and plan, so a dimension used by several joins is counted
    once."""
    key = (id(df.sparkSession), df.semanticHash())
    n = _COUNTS.get(key)
    if n is None:
        n = _COUNTS[key] = df.count()
    return F.broadcast(df) if n <= max_rows else df


def token_dim(tokens: DataFrame) -> DataFrame:
    """One token row per canonical coin type (smallest id wins)."""
    t = tokens.withColumn("coin", canonical_coin("token_address"))
    w = Window.partitionBy("coin").orderBy("id")
    return t.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def token_decimals(tokens: DataFrame) -> DataFrame:
    """(coin, decimals) with null decimals left null for the caller's default."""
    return token_dim(tokens).select("coin", F.col("token_decimals").alias("decimals"))


def pool_dim(pools: DataFrame) -> DataFrame:
    """Pools keyed by pool id with canonical token types."""
    return pools.select(
        F.col("pool").alias("pool_key"),
        canonical_coin("token0").alias("token0"),
        F.col("token0_decimal").alias("dec0"),
        canonical_coin("token1").alias("token1"),
        F.col("token1_decimal").alias("dec1"),
        "exchange_name", "lp_type", "fee",
    ).dropDuplicates(["pool_key"])


def fence(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once, in this operator.

    Filters above a projection are normally rewritten in terms of the
    projection's inputs, which copies wide CASE expressions into the
    filter and the code generator.  A generator node is a boundary the
    optimizer does not push filters through, so decoders put one between
    computing their fields and testing them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (nulls last), so repeated
    keys with different content resolve the same way on every run.
    ``row_number() = 1`` is planned with a per-partition group limit, so
    duplicates are dropped before the shuffle as well as after it."""
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")
