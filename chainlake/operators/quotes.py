"""External USD quotes of base tokens and the nearest-quote lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import as_long, canonical_coin
from chainlake.operators.temporal import HOUR_MS, nearest_asof
from chainlake.registry import NATIVE_COIN


def load_quotes(quote_responses: DataFrame) -> DataFrame:
    """One USD quote per (asset, time) from landed chart responses: key in
    epoch seconds × 1000 is the time, v[0] (or 0) the price; overlapping
    responses that repeat a point keep the largest price."""
    pts = quote_responses.select("asset_id", F.explode("data.points").alias("k", "v"))
    pts = pts.select(
        "asset_id",
        (as_long("k") * 1000).alias("timestamp_ms"),
        F.coalesce(F.get(F.col("v.v"), 0), F.lit(0.0)).alias("price"),
    ).where(F.col("timestamp_ms").isNotNull())
    return pts.groupBy("asset_id", "timestamp_ms").agg(F.max("price").alias("price"))


def base_token_assets(base_tokens: DataFrame) -> DataFrame:
    """Base tokens keyed by canonical coin type."""
    return base_tokens.select(canonical_coin("token_address").alias("coin"), "asset_id") \
        .dropDuplicates(["coin"])


def native_asset_quotes(base_tokens: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes of the asset that prices the native coin."""
    native = base_token_assets(base_tokens).where(F.col("coin") == NATIVE_COIN).select("asset_id")
    return quotes.join(native, "asset_id", "left_semi")


def attach_nearest_quote(df: DataFrame, quotes: DataFrame, *, asset_col: str, time_col: str,
                         price_alias: str = "quote_price", time_alias: str = "quote_ms") -> DataFrame:
    """Nearest quote of each row's asset, before or after; null on a miss."""
    q = quotes.select(F.col("asset_id").alias("_qa"), F.col("timestamp_ms").alias("_qt"),
                      F.col("price").alias(price_alias))
    out = nearest_asof(df, q, left_key=asset_col, left_time=time_col,
                       right_key="_qa", right_time="_qt", carry=[price_alias])
    return out.withColumnRenamed("_match_t", time_alias)


def nearest_quotes_of_all(events: DataFrame, tokens: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every event with every token and its asset's quote nearest in time
    (``price``, ``quote_ms``), before or after; the earlier wins a tie and
    both are null for an asset without quotes.

    The quotes of an asset divide the quoted span among them, so a moment
    falls into one interval per token.  Intervals are listed under the hours
    they touch and events find them by their hour; times outside the span
    count as its ends."""
    first, last = quotes.agg(F.min("timestamp_ms"), F.max("timestamp_ms")).first()
    first, last = F.lit(first or 0), F.lit(last or 0)
    w = Window.partitionBy("asset_id").orderBy("timestamp_ms")
    t = F.col("timestamp_ms")
    spans = quotes.select(
        "asset_id", "price", t.alias("quote_ms"),
        (F.floor((F.lag(t).over(w) + t) / 2) + 1).alias("low"), F.floor((t + F.lead(t).over(w)) / 2).alias("high"))
    spans = tokens.join(spans, "asset_id", "left") \
        .withColumns({"low": F.coalesce("low", first), "high": F.coalesce("high", last)}) \
        .withColumn("hour", F.explode(F.sequence(F.floor(F.col("low") / HOUR_MS), F.floor(F.col("high") / HOUR_MS))))
    at = events.withColumn("_at", F.least(F.greatest("timestamp_ms", first), last)) \
        .withColumn("hour", F.floor(F.col("_at") / HOUR_MS))
    return at.join(spans, "hour").where("_at between low and high").drop("_at", "hour", "low", "high")
