"""Temporal joins without nested loops.

Catalyst has no range-join strategy, so each as-of join turns the small,
slowly growing side (quotes, feed rows) into validity intervals with a
window over that side only, explodes every interval into the time buckets
it overlaps, and equi-joins on (key, bucket) with the interval bounds as
a residual filter.  The large side is never windowed: partitioning events
by token would send every event of the native coin to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _bucketed(intervals: DataFrame, bucket_ms: int) -> DataFrame:
    return intervals.withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col("_lo") / bucket_ms).cast("bigint"),
                                   F.floor(F.col("_hi") / bucket_ms).cast("bigint"))))


def nearest_asof(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
                 right_key: str, right_time: str, carry: list[str],
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """For each left row, the right row of the same key nearest in time,
    before or after, with no distance limit; at equal distance the earlier
    wins.  ``carry`` names right columns to bring along (null on a miss).

    Right rows must be unique per (key, time).  With right times
    p < t < n, row t owns [(p + t) div 2 + 1, (t + n) div 2]; the first and
    last intervals are closed at their own time and probes are clamped to
    the key's first and last time, so every bucket list stays finite.
    """
    r = right.select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"), *carry)
    w = Window.partitionBy("_k").orderBy("_t")
    r = r.withColumn("_prev", F.lag("_t").over(w)).withColumn("_next", F.lead("_t").over(w))
    r = r.withColumn("_lo", F.coalesce(F.floor((F.col("_prev") + F.col("_t")) / 2) + 1, F.col("_t"))) \
        .withColumn("_hi", F.coalesce(F.floor((F.col("_t") + F.col("_next")) / 2), F.col("_t")))
    bounds = r.groupBy(F.col("_k").alias("_bk")).agg(F.min("_t").alias("_first"),
                                                     F.max("_t").alias("_last"))
    r = _bucketed(r, bucket_ms).select("_k", "_b", "_lo", "_hi", F.col("_t").alias("_match_t"), *carry)

    probe = left.join(bounds, left[left_key] == bounds["_bk"], "left") \
        .withColumn("_probe", F.when(F.col(left_time).isNotNull(), F.least(
            F.greatest(F.col(left_time), F.col("_first")), F.col("_last")))) \
        .withColumn("_pb", F.floor(F.col("_probe") / bucket_ms).cast("bigint")) \
        .drop("_first", "_last")
    cond = (probe["_bk"] == r["_k"]) & (probe["_pb"] == r["_b"]) \
        & (probe["_probe"] >= r["_lo"]) & (probe["_probe"] <= r["_hi"])
    out = probe.join(r, cond, "left")
    return out.drop("_bk", "_k", "_b", "_lo", "_hi", "_probe", "_pb")


def backward_asof(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
                  right_key: str, right_time: str, carry: list[str], tolerance_ms: int,
                  tie_break: str | None = None, bucket_ms: int = HOUR_MS) -> DataFrame:
    """For each left row, the latest right row of the same key with time
    in [t - tolerance, t], both ends inclusive; ``tie_break`` picks the
    smallest value among right rows sharing a time.  Right row at time s
    owns [s, min(next - 1, s + tolerance)], at most tolerance/bucket + 2
    buckets, so the exploded side stays proportional to the right side.
    """
    r = right.select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"), *carry,
                     *([F.col(tie_break).alias("_tie")] if tie_break else []))
    if tie_break:
        wt = Window.partitionBy("_k", "_t").orderBy("_tie")
        r = r.withColumn("_rn", F.row_number().over(wt)).where("_rn = 1").drop("_rn", "_tie")
    else:
        r = r.dropDuplicates(["_k", "_t"])
    w = Window.partitionBy("_k").orderBy("_t")
    r = r.withColumn("_next", F.lead("_t").over(w))
    r = r.withColumn("_lo", F.col("_t")).withColumn(
        "_hi", F.least(F.coalesce(F.col("_next") - 1, F.col("_t") + tolerance_ms),
                       F.col("_t") + tolerance_ms))
    r = _bucketed(r, bucket_ms).select("_k", "_b", "_lo", "_hi", F.col("_t").alias("_match_t"), *carry)
    probe = left.withColumn("_pb", F.floor(F.col(left_time) / bucket_ms).cast("bigint"))
    cond = (probe[left_key] == r["_k"]) & (probe["_pb"] == r["_b"]) \
        & (probe[left_time] >= r["_lo"]) & (probe[left_time] <= r["_hi"])
    return probe.join(r, cond, "left").drop("_k", "_b", "_lo", "_hi", "_pb")


def nearest_asof_series(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
                        carry: list[str], bucket_ms: int = HOUR_MS) -> DataFrame:
    """``nearest_asof`` against a single series (one asset's quotes).

    The series' first and last times are two scalars read from a small
    aggregate, so probes are clamped with literals and the join is an
    equi-join on the time bucket alone: no constant join key for the
    optimizer to fold into a cartesian product."""
    r = right.select(F.col(right_time).alias("_t"), *carry)
    first, last = r.agg(F.min("_t"), F.max("_t")).first()
    if first is None:
        out = left
        for c in carry:
            out = out.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
        return out.withColumn("_match_t", F.lit(None).cast("bigint"))
    w = Window.orderBy("_t")
    r = r.withColumn("_prev", F.lag("_t").over(w)).withColumn("_next", F.lead("_t").over(w))
    r = r.withColumn("_lo", F.coalesce(F.floor((F.col("_prev") + F.col("_t")) / 2) + 1, F.col("_t"))) \
        .withColumn("_hi", F.coalesce(F.floor((F.col("_t") + F.col("_next")) / 2), F.col("_t")))
    r = _bucketed(r, bucket_ms).select("_b", "_lo", "_hi", F.col("_t").alias("_match_t"), *carry)
    probe = left.withColumn("_probe", F.least(F.greatest(F.col(left_time), F.lit(first)), F.lit(last))) \
        .withColumn("_pb", F.floor(F.col("_probe") / bucket_ms).cast("bigint"))
    cond = (probe["_pb"] == r["_b"]) & (probe["_probe"] >= r["_lo"]) & (probe["_probe"] <= r["_hi"])
    return probe.join(r, cond, "left").drop("_b", "_lo", "_hi", "_probe", "_pb")
