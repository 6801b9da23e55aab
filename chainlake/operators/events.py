"""Delivered chain events: identity, dedupe, routing and time bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions import as_long, positive_long, valid_day
from chainlake.registry import SWAP_TOPICS

EVENT_KEY = ["tx_digest", "event_seq"]
# Order that picks one delivery when copies of an event key differ.
EVENT_ORDER = ["checkpoint", "timestamp_ms", "event_type", "parsed_json", "sender"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (tx_digest, event_seq) of normalized events."""
    from chainlake.operators.dims import first_per_key
    return first_per_key(events, EVENT_KEY, [c for c in EVENT_ORDER if c in events.columns])


def normalize_events(chain_events: DataFrame) -> DataFrame:
    """Flat, typed view of the event topic: one row per delivery.

    Keeps the wire text (payload, type) and adds parsed checkpoint,
    sequence and time columns.
    """
    return chain_events.select(
        F.col("id.txDigest").alias("tx_digest"),
        as_long("id.eventSeq").alias("event_seq"),
        as_long("checkpoint").alias("checkpoint"),
        F.col("packageId").alias("package_id"),
        F.col("transactionModule").alias("transaction_module"),
        F.col("sender"),
        F.col("type").alias("event_type"),
        F.col("parsedJson").alias("parsed_json"),
        positive_long("timestampMs").alias("timestamp_ms"),
        F.col("gasUsed").alias("gas_used"),
        F.col("dateKey").alias("date_key"),
    )


def distinct_events(chain_events: DataFrame) -> DataFrame:
    """One row per (tx_digest, event_seq).  Redelivered copies are
    identical, so any survivor will do; the hash aggregate dedupes
    map-side before the shuffle."""
    return dedupe_events(normalize_events(chain_events))


def events_of_type(chain_events: DataFrame, *, prefixes=(), exact=()) -> DataFrame:
    """Distinct events whose type starts with a prefix or equals a type.

    The filter runs before the dedupe, so the shuffle only carries the
    matching rows.
    """
    e = normalize_events(chain_events)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("event_type").startswith(p)
    for t in exact:
        cond = cond | (F.col("event_type") == t)
    return dedupe_events(e.where(cond))


def route_events(chain_events: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct event and swap handler whose topic is a prefix
    of the event type.  Prefix tests are expressions inside one scan, so
    no join against the registry (which would plan as a nested loop)."""
    topics = topics or SWAP_TOPICS
    e = normalize_events(chain_events)
    cond = F.lit(False)
    for t in topics.values():
        cond = cond | F.col("event_type").startswith(t)
    e = e.where(cond)
    handlers = F.filter(
        F.array(*[F.when(F.col("event_type").startswith(t), F.lit(name))
                  for name, t in topics.items()]),
        lambda h: h.isNotNull(),
    )
    return e.select(*EVENT_KEY, F.explode(handlers).alias("handler")).distinct()


def checkpoint_range(chain_events: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """Events of a checkpoint window: lo < c < hi, or c > lo when live."""
    e = normalize_events(chain_events).where(F.col("checkpoint") > lo)
    if hi is not None:
        e = e.where(F.col("checkpoint") < hi)
    return dedupe_events(e.select("tx_digest", "event_seq", "checkpoint"))


def assign_day_partitions(chain_events: DataFrame) -> DataFrame:
    """A UTC day per delivery: the existing day key when it is a valid
    date, else the day of the epoch-millisecond time, else null."""
    ts = as_long("timestampMs")
    return chain_events.select(
        F.col("id.txDigest").alias("tx_digest"),
        as_long("id.eventSeq").alias("event_seq"),
        F.coalesce(valid_day("dateKey"),
                   F.to_date(F.timestamp_millis(ts))).alias("day"),
    )


def export_events_day(chain_events: DataFrame, day: str, event_type: str) -> DataFrame:
    """One day's events of one exact type, shaped for a JSON export."""
    e = chain_events.where((F.col("dateKey") == day) & (F.col("type") == event_type))
    return e.select(
        F.col("id.txDigest").alias("tx_digest"),
        as_long("id.eventSeq").alias("event_seq"),
        F.col("packageId").alias("package_id"),
        F.col("sender"),
        F.col("parsedJson").alias("parsed_json"),
        as_long("timestampMs").alias("timestamp_ms"),
        as_long("checkpoint").alias("checkpoint"),
    ).dropDuplicates(EVENT_KEY)


def approx_daily_active_senders(chain_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per delivered day, and the
    exact delivery count.  Redeliveries cannot change a distinct count."""
    return chain_events.groupBy(F.col("dateKey").alias("day")).agg(
        F.approx_count_distinct("sender", rsd).alias("distinct_senders"),
        F.count(F.lit(1)).alias("n_rows"),
    )
