"""Price feed from trades, and feed lookups by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import canonical_coin
from chainlake.operators.dims import checked_broadcast, token_dim
from chainlake.operators.temporal import backward_asof
from chainlake.operators.trades import trade_legs
from chainlake.registry import CHAIN

FIVE_MIN_MS = 300_000
SIX_HOURS_MS = 21_600_000
HEAD_WINDOW = 300


def _feed_rows(prices: DataFrame, tokens: DataFrame, stamp: F.Column | str) -> DataFrame:
    """Attach token metadata and a stable id to per-token prices."""
    meta = checked_broadcast(token_dim(tokens).select(
        F.col("coin").alias("token_address"), "token_symbol", "token_name", "token_decimals"))
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    out = prices.join(meta, "token_address", "left").withColumn("timestamp", stamp)
    return out.select(
        F.substring(F.sha2(F.concat_ws("|", F.lit(CHAIN), "token_address", F.col("timestamp").cast("string")),
                           256), 1, 24).alias("id"),
        "token_address",
        F.coalesce("token_symbol", F.lit("")).alias("token_symbol"),
        F.coalesce("token_name", F.lit("")).alias("token_name"),
        F.coalesce("token_decimals", F.lit(9)).alias("token_decimals"),
        F.lit(CHAIN).alias("chain"),
        "price", "timestamp", "n_legs")


def price_feed_tick(trades: DataFrame, tokens: DataFrame, head: int, as_of_ms: int,
                    window: int = HEAD_WINDOW) -> DataFrame:
    """One tick of the feed: the unweighted mean unit price per token over
    trade legs of blocks [head - window, head] with amount_usd > 0 and
    quantity out > 0, stamped with the start of the minute of as_of."""
    t = trades.where((F.col("block") >= head - window) & (F.col("block") <= head)
                     & (F.col("amount_usd") > 0) & (F.col("quanlity_out") > 0))
    legs = trade_legs(t)
    prices = legs.groupBy("token_address").agg(
        F.avg("unit_price").alias("price"), F.count(F.lit(1)).alias("n_legs"))
    return _feed_rows(prices, tokens, F.lit((as_of_ms // 60_000) * 60_000).cast("bigint"))


def tick_heads(checkpoints: DataFrame, tick_ms: int = FIVE_MIN_MS) -> DataFrame:
    """Every tick mark of the span with its head: the last checkpoint at
    or before the mark.  Marks without a new checkpoint keep the previous
    head.  The tick table has one row per five minutes of span (about
    105,000 a year), whatever the data volume, so its running maximum is a
    small ordered scan."""
    from chainlake.functions import as_long
    cp = checkpoints.select(as_long("sequenceNumber").alias("seq"), as_long("timestampMs").alias("ts")) \
        .where(F.col("seq").isNotNull() & F.col("ts").isNotNull())
    slot = cp.withColumn("tick", F.ceil(F.col("ts") / tick_ms) * tick_ms) \
        .groupBy("tick").agg(F.max("seq").alias("slot_head"))
    span = slot.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    marks = span.select(F.explode(F.sequence("lo", "hi", F.lit(tick_ms).cast("bigint"))).alias("tick"))
    t = marks.join(slot, "tick", "left")
    w = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.withColumn("head", F.max("slot_head").over(w)).select("tick", "head")


def price_feed_history(trades: DataFrame, tokens: DataFrame, checkpoints: DataFrame,
                       window: int = HEAD_WINDOW, tick_ms: int = FIVE_MIN_MS) -> DataFrame:
    """The tick for every five-minute mark in one pass.

    Legs are summed per (token, block) first; each block's sums are sent
    to the band of heads [block, block + window] through an equi-join on
    head div window (two buckets per block), then summed per (token,
    tick).  No nested loop, and work grows with blocks, not blocks×ticks."""
    t = trades.where((F.col("amount_usd") > 0) & (F.col("quanlity_out") > 0))
    legs = trade_legs(t).groupBy("token_address", "block").agg(
        F.sum("unit_price").alias("s"), F.count(F.lit(1)).alias("n"))
    legs = legs.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("block") / window), F.floor((F.col("block") + window) / window))))
    heads = tick_heads(checkpoints, tick_ms).withColumn("bucket", F.floor(F.col("head") / window))
    j = legs.join(heads, "bucket").where((F.col("head") >= F.col("block"))
                                         & (F.col("head") <= F.col("block") + window))
    prices = j.groupBy("token_address", "tick").agg(
        (F.sum("s") / F.sum("n")).alias("price"), F.sum("n").alias("n_legs"))
    return _feed_rows(prices, tokens, "tick")


def feed_prices(price_feeds: DataFrame, chain: str = CHAIN) -> DataFrame:
    """Published feed rows usable for lookups: the chain's rows with a
    price, keyed by canonical token."""
    return price_feeds.where((F.col("chain") == chain) & F.col("price").isNotNull()) \
        .select(canonical_coin("token_address").alias("coin"), "timestamp", "price", "id", "token_symbol")


def price_asof(df: DataFrame, price_feeds: DataFrame, *, token_col: str, time_col: str,
               prefix: str = "", tolerance_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Latest feed price of the row's token in [t - 6h, t] (ties: smallest
    id).  Adds ``{prefix}price`` (0 on a miss) and ``{prefix}symbol``
    ('N/A' on a miss)."""
    f = feed_prices(price_feeds).select(
        F.col("coin").alias("_fc"), F.col("timestamp").alias("_ft"),
        F.col("price").alias("_fp"), F.col("token_symbol").alias("_fs"), F.col("id").alias("_fid"))
    out = backward_asof(df, f, left_key=token_col, left_time=time_col, right_key="_fc",
                        right_time="_ft", carry=["_fp", "_fs"], tolerance_ms=tolerance_ms,
                        tie_break="_fid")
    return out.withColumn(f"{prefix}price", F.coalesce("_fp", F.lit(0.0))) \
        .withColumn(f"{prefix}symbol", F.coalesce("_fs", F.lit("N/A"))) \
        .drop("_fp", "_fs", "_match_t")


def latest_prices(price_feeds: DataFrame) -> DataFrame:
    """Newest feed row per (chain, canonical token), of any age; ties by
    smallest id.  Null prices take part like others."""
    f = price_feeds.withColumn("token_address", canonical_coin("token_address"))
    best = F.min_by(F.struct("id", "price", "timestamp"),
                    F.struct(-F.col("timestamp"), F.col("id")))
    return f.groupBy("chain", "token_address").agg(best.alias("b")).select(
        "chain", "token_address", F.col("b.id").alias("id"), F.col("b.price").alias("price"),
        F.col("b.timestamp").alias("timestamp"))


def latest_price_at(price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Latest feed row per token at or before a time, of any age."""
    return latest_prices(price_feeds.where(F.col("timestamp") <= as_of_ms))
