"""Market views: hourly candles of token prices and the depth of
concentrated-liquidity pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import raw_digits
from chainlake.operators.dims import checked_broadcast, first_per_key
from chainlake.operators.trades import trade_legs

Q64 = float(2 ** 64)
HOUR_MS = 3_600_000


def candles(trades: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Open, high, low and close unit price in USD and traded volume per
    token and hour, with trades in chain order.  One map-side combined
    aggregate, so a busy token is no hot spot.  A trade without a time has
    no hour and is left out."""
    legs = trade_legs(trades.where(F.col("timestamp_ms").isNotNull()))
    order = F.struct("block", "timestamp_ms", "tx_hash", "log_index", "side")
    start = F.col("timestamp_ms") - F.pmod(F.col("timestamp_ms"), F.lit(width_ms))
    return legs.groupBy("token_address", F.timestamp_millis(start).alias("hour")).agg(
        F.min_by("unit_price", order).alias("open"), F.max("unit_price").alias("high"),
        F.min("unit_price").alias("low"), F.max_by("unit_price", order).alias("close"),
        F.sum("amount_usd").alias("volume_usd"), F.count(F.lit(1)).alias("n_trades"))


def pool_liquidity_depth(positions: DataFrame, pools: DataFrame) -> DataFrame:
    """Active liquidity and token amounts between neighbouring position
    bounds of every pool.

    Each position adds its liquidity at its lower tick and takes it away at
    its upper one; changes are summed per tick before the running sum, so a
    pool's window holds its distinct ticks, however many positions it has."""
    liquidity = raw_digits("liquidity").try_cast("decimal(38,0)")
    p = positions.dropDuplicates(["position"]).withColumn("l", liquidity) \
        .where((F.col("l") > 0) & (F.col("tick_lower") < F.col("tick_upper")))
    change = p.select("pool", F.inline(F.array(
        F.struct(F.col("tick_lower").alias("tick_from"), F.col("l").alias("dl"), F.lit(1).alias("dn")),
        F.struct(F.col("tick_upper").alias("tick_from"), (-F.col("l")).alias("dl"), F.lit(-1).alias("dn"))))) \
        .groupBy("pool", "tick_from").agg(F.sum("dl").alias("dl"), F.sum("dn").alias("dn"))
    by_tick = Window.partitionBy("pool").orderBy("tick_from")
    d = change.select("pool", "tick_from", F.lead("tick_from").over(by_tick).alias("tick_to"),
                      F.sum("dl").over(by_tick).cast("decimal(38,0)").alias("liquidity"),
                      F.sum("dn").over(by_tick).alias("n_positions")).where(F.col("tick_to").isNotNull())
    state = first_per_key(pools.select("pool", "id", "token0_decimal", "token1_decimal", "tick",
                                       (F.col("sqrt_price").try_cast("double") / Q64).alias("q")), ["pool"], ["id"])
    d = d.join(checked_broadcast(state), "pool")
    lo, hi = (F.pow(F.lit(1.0001), F.col(t) / 2) for t in ("tick_from", "tick_to"))
    s = F.least(F.greatest("q", lo), hi)
    amount = F.col("liquidity").cast("double")
    shift = F.pow(F.lit(10.0), F.col("token0_decimal") - F.col("token1_decimal"))
    return d.select(
        "pool", "tick_from", "tick_to", "liquidity", "n_positions",
        (amount * (1 / s - 1 / hi) / F.pow(F.lit(10.0), "token0_decimal")).alias("amount_a"),
        (amount * (s - lo) / F.pow(F.lit(10.0), "token1_decimal")).alias("amount_b"),
        (F.pow(F.lit(1.0001), "tick_from") * shift).alias("price_from"),
        (F.pow(F.lit(1.0001), "tick_to") * shift).alias("price_to"),
        ((F.col("tick_from") <= F.col("tick")) & (F.col("tick") < F.col("tick_to"))).alias("is_current"))
