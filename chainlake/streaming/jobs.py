"""Streaming jobs: each reads a lake table as a stream from its start,
runs every available micro-batch through the batch operators, and
returns its output table read back.  Progress lives in the checkpoint
folder passed in, so calling a job again with the same folders resumes
where it stopped and adds nothing for input already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions import as_long, positive_long
from chainlake.operators import chain, ledgers as L, quotes as qu, trades as tr
from chainlake.operators.dims import first_per_key
from chainlake.operators.events import EVENT_KEY
from chainlake.operators.indexer import IndexerSpec, has_prefix, run_indexer
from chainlake.operators.prices import FIVE_MIN_MS
from chainlake.registry import CHAIN
from chainlake.sources import Lake
from chainlake.sources.schemas import CHECKPOINT_DDL, EVENT_DDL, EVENT_INDEX_DDL, TRANSACTION_DDL
from chainlake.streaming.runner import (
    append_keyed, keyed_state, read_keyed, read_spans, run_batches, run_to_files, span_of, spans_of, table_stream)

CHECKPOINT_DDL_WITH_DAY = f"{CHECKPOINT_DDL}, datekey string"
TRADE_KEY = ["tx_hash", "log_index"]
DAY_MS = 86_400_000
STANDING_DDL = "digest string, checkpoint bigint, datekey date, timestamp_ms bigint, n_events int, status string"
TX_DDL_WITH_DAY = f"{TRANSACTION_DDL}, datekey string"


def stream_source(spark: SparkSession, root: str, out: str, after: int,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic from its start, parsed with an explicit schema,
    keeping deliveries whose checkpoint is after the resume point."""
    s = table_stream(spark, root, "chain_events", EVENT_DDL, max_files_per_trigger)
    parsed = s.select(
        F.col("id.txDigest").alias("tx_digest"), as_long("id.eventSeq").alias("event_seq"),
        as_long("checkpoint").alias("checkpoint"), F.col("type").alias("event_type"), "sender",
        F.col("parsedJson").alias("parsed_json"), as_long("timestampMs").alias("timestamp_ms"))
    run_to_files(parsed.where(F.col("checkpoint") > after), f"{out}/data", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_dedupe_events(spark: SparkSession, root: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop redelivered events by (checkpoint, digest, sequence), however
    late the copy.  The keys seen so far are Spark's keyed state: a batch
    looks up its own keys and never reads the output, and a null in a key
    equals another null."""
    s = table_stream(spark, root, "chain_events", EVENT_DDL, max_files_per_trigger).select(
        as_long("checkpoint").alias("checkpoint"), F.col("id.txDigest").alias("tx_digest"),
        as_long("id.eventSeq").alias("event_seq"), F.col("type").alias("event_type"), "sender")
    with keyed_state(spark):
        run_to_files(s.dropDuplicates(["checkpoint", "tx_digest", "event_seq"]), f"{out}/data", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_archive(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Delivered records into one-day UTC partitions by record time (gzip
    JSON, redeliveries kept, late records in their own day); records
    without a usable time go to a dead-letter output.  Two file-sink
    queries with their own checkpoints, each exactly-once."""
    s = table_stream(spark, root, "chain_events", EVENT_DDL)
    ts = positive_long("timestampMs")
    good = s.where(ts.isNotNull()).select(
        F.to_date(F.timestamp_millis(ts)).alias("day"), F.col("id.txDigest").alias("tx_digest"),
        as_long("id.eventSeq").alias("event_seq"), ts.alias("timestamp_ms"),
        F.to_json(F.struct(*[F.col(c) for c in s.columns])).alias("record"))
    bad = s.where(ts.isNull()).select(F.to_json(F.struct(*[F.col(c) for c in s.columns])).alias("record"),
                                      F.lit("no_time").alias("reason"))
    run_to_files(good, f"{out}/archive", f"{out}/_checkpoint_archive", fmt="json", partition_by=["day"],
                 options={"compression": "gzip"})
    run_to_files(bad, f"{out}/dead_letter", f"{out}/_checkpoint_dead", fmt="json",
                 options={"compression": "gzip"})
    return spark.read.schema("tx_digest string, event_seq bigint, timestamp_ms bigint, day date") \
        .json(f"{out}/archive").select("day", "tx_digest", "event_seq", "timestamp_ms")


def stream_chain_fanout(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed transactions as a stream; each micro-batch emits valid
    transactions, flattened events and event-index rows.  Checkpoints are a
    stream of their own, so that blocks without transactions are recorded
    too.  All outputs are appended by natural key.

    A bad transaction fails its whole checkpoint, also in other batches;
    ``accepted_so_far`` reads the transactions that stand."""
    lake = Lake(spark, root)
    checkpoints = lake.checkpoints
    s = table_stream(spark, root, "transactions", TX_DDL_WITH_DAY, max_files_per_trigger)

    def batch(b: DataFrame, _: int) -> None:
        b = b.persist()
        spans = spans_of(b, as_long("checkpoint"))
        acc = chain.accepted_transactions(checkpoints, b)
        append_keyed(acc.select("digest", as_long("checkpoint").alias("checkpoint"),
                                F.col("day").alias("datekey"), "timestamp_ms",
                                F.size("events").alias("n_events"),
                                F.col("effects.status.status").alias("status")),
                     f"{out}/transactions", ["digest", "checkpoint"], "checkpoint", spans)
        append_keyed(chain.failed_checkpoints(b), f"{out}/failed_checkpoints", ["checkpoint_num"], "checkpoint_num", spans)
        events = chain.flatten_events(b)
        append_keyed(events, f"{out}/events", EVENT_KEY, "checkpoint", spans)
        index = chain.build_event_index(events, checkpoints)
        append_keyed(index, f"{out}/index", ["checkpoint_seq", "tx_digest", "event_seq"], "checkpoint_seq", spans)
        b.unpersist()

    def checkpoint_batch(b: DataFrame, _: int) -> None:
        cps = chain.valid_checkpoints(b).select(
            F.col("seq").alias("checkpoint_seq"), "digest", as_long("timestampMs").alias("timestamp_ms"),
            "epoch", "datekey")
        append_keyed(cps, f"{out}/checkpoints", ["checkpoint_seq"], "checkpoint_seq", spans_of(b, as_long("sequenceNumber")))

    run_batches(table_stream(spark, root, "checkpoints", CHECKPOINT_DDL_WITH_DAY), f"{out}/_checkpoint_blocks",
                checkpoint_batch)
    run_batches(s, f"{out}/_checkpoint", batch)
    return read_keyed(spark, f"{out}/index", EVENT_INDEX_DDL)


def accepted_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The transactions of ``stream_chain_fanout`` without those of failed
    checkpoints, one per digest."""
    failed = read_keyed(spark, f"{out}/failed_checkpoints", "checkpoint_num bigint").withColumnRenamed("checkpoint_num", "checkpoint")
    standing = read_keyed(spark, f"{out}/transactions", STANDING_DDL).join(failed, "checkpoint", "left_anti")
    return first_per_key(standing, ["digest"], ["checkpoint", "timestamp_ms", "datekey"])


def stream_trades(spark: SparkSession, root: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The swap indexer per micro-batch of the event stream.

    A trade without a base token takes its price from trades of the blocks
    just before it, which may arrive earlier or later.  So each batch stores
    its trades by key and values anew all stored trades whose price it can
    touch; the last value of each trade stands, as if all had come at once."""
    lake = Lake(spark, root)
    pools, tokens, base = lake.pools, lake.tokens, lake.base_tokens
    quotes = qu.load_quotes(lake.quote_responses)
    s = table_stream(spark, root, "chain_events", EVENT_DDL, max_files_per_trigger)
    reach = tr.VWAP_WINDOW_BLOCKS - 1

    def batch(b: DataFrame, number: int) -> None:
        quoted = tr.attach_gas_fee(tr.quote_value(tr.swaps(b, pools, tokens), base, quotes), base, quotes) \
            .withColumn("id", tr.trade_id(F.col("chain"), F.col("tx_hash"), F.col("log_index"))).persist()
        spans = spans_of(quoted, F.col("block") - reach, F.col("block") + reach)
        append_keyed(quoted, f"{out}/quoted", TRADE_KEY, "block", spans)
        blocks = quoted.select(F.explode(F.sequence("block", F.col("block") + reach)).alias("block")).distinct().persist()
        first, last = blocks.agg(F.min("block"), F.max("block")).first()
        if first is not None:
            stored = read_spans(spark, f"{out}/quoted", spans, quoted.schema) \
                .where(F.col("block").between(first - reach, last))
            donors = stored.where("base_side is not null").withColumn("amount_usd", F.col("quote_usd"))
            tr.apply_fallback(stored.join(blocks, "block", "left_semi"), donors) \
                .select(*tr.STORED_TRADE_COLUMNS, F.lit(number).alias("revision")) \
                .write.mode("overwrite").parquet(f"{out}/revisions/batch={number}")
        blocks.unpersist()
        quoted.unpersist()

    run_batches(s, f"{out}/_checkpoint", batch)
    return first_per_key(spark.read.parquet(f"{out}/revisions"), TRADE_KEY, [F.col("revision").desc()]) \
        .select(*tr.STORED_TRADE_COLUMNS)


def stream_ledgers(spark: SparkSession, root: str, out: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """All DeFi handlers per micro-batch into the five ledger tables,
    exactly once across restarts.

    Some events need another event of their transaction: lending events their
    pool's, rewards the unlock that names their position.  Both kinds are
    stored, and a batch that brings one of them handles those that came
    before anew.  A row is known by its id and the last batch's stands, so it
    does not matter which batch holds which event."""
    lake = Lake(spark, root)
    dims = (lake.pools, lake.tokens, lake.price_feeds, lake.base_tokens, qu.load_quotes(lake.quote_responses))
    s = table_stream(spark, root, "chain_events", EVENT_DDL, max_files_per_trigger)
    key = {"tx_digest": F.col("id.txDigest"), "event_seq": F.col("id.eventSeq"), "number": as_long("checkpoint")}

    def batch(b: DataFrame, number: int) -> None:
        paired = b.where(L.is_paired("type")).withColumns(key).persist()
        spans = spans_of(paired, "number")
        append_keyed(paired, f"{out}/paired_events", list(key), "number", spans)
        partners = read_spans(spark, f"{out}/paired_events", spans, paired.schema) \
            .join(paired.select("tx_digest").distinct(), "tx_digest", "left_semi").select(*b.columns)
        b = b.unionByName(partners).persist()
        for name, df in L.defi_ledgers(b, *dims).items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/revision={number}")
        b.unpersist()
        paired.unpersist()

    run_batches(s, f"{out}/_checkpoint", batch)
    parts = []
    for name in L.LEDGER_TABLES:
        t = first_per_key(spark.read.parquet(f"{out}/{name}"), ["id"], [F.col("revision").desc()]).drop("revision")
        parts.append(t.select(F.lit(name).alias("ledger"), "id", "tx_hash", "log_index", "owner", "position",
                              "action", "protocol", "block", "timestamp",
                              F.to_json(F.struct(*t.columns)).alias("row")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def stream_indexer(spark: SparkSession, root: str, out: str, spec: IndexerSpec, after: int | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A user's event handler live: events after a checkpoint, each handled
    once however often it is delivered.  A batch that is repeated after a
    crash replaces its own rows."""
    s = table_stream(spark, root, "chain_events", EVENT_DDL, max_files_per_trigger).where(has_prefix("type", spec))

    def batch(b: DataFrame, number: int) -> None:
        run_indexer(b, spec, after).write.mode("overwrite").parquet(f"{out}/rows/batch={number}")

    with keyed_state(spark):
        run_batches(s.dropDuplicates(["id"]), f"{out}/_checkpoint", batch)
    return spark.read.parquet(f"{out}/rows").drop("batch")


def stream_price_feed(spark: SparkSession, out: str, trades_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute event-time windows of valued trade legs, read as a stream
    from the trade table: the unweighted mean unit price per token and window.

    Each batch stores its sums by day, and a window's price is the quotient of
    all its sums so far.  A trade that comes days late still counts, the newest
    windows are there at once, and every price that a batch changes goes out
    as a new topic record keyed 'chain-token'."""
    reader = spark.readStream.schema(spark.read.parquet(trades_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trades = reader.parquet(trades_path)
    keys = ["token_address", "timestamp"]

    def prices(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*keys).agg((F.sum("total") / F.sum("n")).alias("price"), F.sum("n").alias("n_legs"))

    def batch(b: DataFrame, number: int) -> None:
        legs = tr.trade_legs(b.withColumn("timestamp_ms", F.unix_millis("timestamp")))
        start = F.floor(F.col("timestamp_ms") / FIVE_MIN_MS) * FIVE_MIN_MS
        sums = legs.groupBy("token_address", start.alias("timestamp")) \
            .agg(F.sum("unit_price").alias("total"), F.count(F.lit(1)).alias("n")).persist()
        sums.withColumns({"span": span_of("timestamp", DAY_MS), "batch": F.lit(number)}) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span", "batch") \
            .parquet(f"{out}/sums")
        near = read_spans(spark, f"{out}/sums", spans_of(sums, "timestamp", size=DAY_MS), sums.schema)
        prices(near.join(sums.select(*keys), keys, "left_semi")).select(
            F.concat(F.lit(f"{CHAIN}-"), "token_address").alias("key"),
            F.to_json(F.struct("token_address", "price", "timestamp")).alias("value")) \
            .write.mode("overwrite").json(f"{out}/topic/batch={number}")
        sums.unpersist()

    run_batches(trades, f"{out}/_checkpoint", batch)
    return prices(spark.read.parquet(f"{out}/sums")).select(
        "token_address", "price", "n_legs", "timestamp", F.concat(F.lit(f"{CHAIN}-"), "token_address").alias("key"))
