"""User-written indexers: a handler is a spec of what to select and how to
map it to rows, run over events chosen by type prefix or transactions
chosen by object type, live (after a checkpoint) or over a backfill range.

A spec compiles to DataFrame expressions, so a user's handler runs as one
Spark plan over whole tables, like the built-in decoders.  A handler that
needs Python, or any number of rows per event, is a table function."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions import as_long, is_json_object
from chainlake.operators.chain import filter_txs_by_object
from chainlake.operators.events import dedupe_events, normalize_events


@dataclass(frozen=True)
class IndexerSpec:
    """``columns`` maps output names to functions of the parsed payload
    column (events) or of the transaction row (transactions).

    ``table``, for events, is a function made by ``pyspark.sql.functions.udtf``
    that takes the payload's text and yields zero or more rows of further
    columns; ``columns`` may then be empty."""
    name: str
    columns: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    prefixes: tuple[str, ...] = ()
    object_types: tuple[str, ...] = ()
    payload_ddl: str | None = None
    where: Callable[[Column], Column] | None = None
    keep_invalid: bool = False
    table: Callable[[Column], DataFrame] | None = None
    extra: dict = field(default_factory=dict)


def _in_range(c: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > lo)
    if hi is not None:
        cond = cond & (c < hi)
    return cond


def has_prefix(event_type: str, spec: IndexerSpec) -> Column:
    return reduce(or_, (F.col(event_type).startswith(p) for p in spec.prefixes))


def run_indexer(source: DataFrame, spec: IndexerSpec, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    """Run a handler: over delivered events when the spec lists prefixes
    (one row per distinct event, or those of its table function), else over transactions touching the
    listed object types (one row per digest).  lo < checkpoint (< hi)."""
    if spec.prefixes:
        e = normalize_events(source)
        e = dedupe_events(e.where(has_prefix("event_type", spec) & _in_range(F.col("checkpoint"), lo, hi)))
        if not spec.keep_invalid:
            e = e.where(is_json_object("parsed_json"))
        p = F.from_json("parsed_json", spec.payload_ddl) if spec.payload_ddl else F.col("parsed_json")
        e = e.withColumn("_payload", p)
        if spec.where is not None:
            e = e.where(spec.where(F.col("_payload")))
        made = []
        if spec.table is not None:
            before = e.columns
            e = e.lateralJoin(spec.table(F.col("parsed_json").outer()))
            made = [c for c in e.columns if c not in before]
        return e.select("tx_digest", "event_seq", "checkpoint", "timestamp_ms",
                        *[fn(F.col("_payload")).alias(n) for n, fn in spec.columns.items()], *made)
    t = source.where(_in_range(as_long("checkpoint"), lo, hi))
    keys = filter_txs_by_object(t, list(spec.object_types))
    rows = t.where(F.col("digest").isNotNull()).join(keys.select("digest"), "digest", "left_semi") \
        .dropDuplicates(["digest"])
    return rows.select("digest", as_long("checkpoint").alias("checkpoint"),
                       *[fn(F.struct(*[F.col(c) for c in t.columns])).alias(n) for n, fn in spec.columns.items()])
