"""Ingest audits over checkpoint status rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions import as_long
from chainlake.operators.chain import checkpoint_reasons, failed_checkpoints
from chainlake.operators.dims import first_per_key
from chainlake.registry import CHAIN

LIVE, BACKFILL = 0, 1
NOT_READY, PROCESSING, DONE, FAILED = 0, 1, 2, 3


def chain_head(checkpoints: DataFrame) -> DataFrame:
    """One row: the largest checkpoint number that parses."""
    return checkpoints.agg(F.max(as_long("sequenceNumber")).alias("head"))


def ingest_lag(block_status: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Chain head minus the highest done live checkpoint, as one aggregate
    over both inputs."""
    heads = checkpoints.select(as_long("sequenceNumber").alias("h"), F.lit(None).cast("bigint").alias("d"))
    done = block_status.where((F.col("status") == DONE) & (F.col("type") == LIVE)) \
        .select(F.lit(None).cast("bigint").alias("h"), F.col("block_number").alias("d"))
    return heads.unionByName(done).agg(F.max("h").alias("head"), F.max("d").alias("last_done")) \
        .withColumn("lag", F.col("head") - F.col("last_done"))


def unfinished(block_status: DataFrame, as_of=None, stale_after_s: int = 3600) -> DataFrame:
    """Status rows with a ``category``: not ready, failed, or processing with
    no update for more than an hour before as_of (default: the newest update
    in the table)."""
    if as_of is None:
        as_of = block_status.agg(F.max("updated_at")).first()[0]
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {stale_after_s} SECONDS")
    cat = (F.when(F.col("status") == NOT_READY, "not_ready")
           .when(F.col("status") == FAILED, "failed")
           .when((F.col("status") == PROCESSING) & (F.col("updated_at") < cutoff), "stale"))
    return block_status.withColumn("category", cat).where(F.col("category").isNotNull())


def ingest_backlog(block_status: DataFrame, as_of=None, stale_after_s: int = 3600) -> DataFrame:
    """Unfinished checkpoints by ingest type and category."""
    return unfinished(block_status, as_of, stale_after_s) \
        .groupBy("type", "category").agg(
            F.count(F.lit(1)).alias("n"), F.min("block_number").alias("min_block"),
            F.max("block_number").alias("max_block"))


def retry_unfinished(block_status: DataFrame, checkpoints: DataFrame, transactions: DataFrame,
                     chain: str = CHAIN) -> DataFrame:
    """Try every unfinished checkpoint again: its new status, and the first
    reason why it still fails.

    A checkpoint is done when it landed valid, none of its transactions is
    invalid and every digest it lists has landed.  Only the records of
    unfinished checkpoints are shuffled."""
    rows = first_per_key(unfinished(block_status).where(F.col("chain") == chain), ["id"],
                         ["block_number", "type", "status"])
    blocks = rows.select("block_number").distinct()
    landed = checkpoint_reasons(checkpoints).withColumnRenamed("seq", "block_number") \
        .join(blocks, "block_number", "left_semi")
    valid = F.col("reject_reason").isNull()
    tried = landed.groupBy("block_number").agg(F.count_if(valid).alias("n_valid"))
    listed = landed.where(valid).select("block_number", F.explode("transactions").alias("digest")) \
        .where(F.col("digest").isNotNull()).distinct()
    own = transactions.select("digest", "checkpoint", "timestampMs", as_long("checkpoint").alias("block_number")) \
        .join(blocks, "block_number", "left_semi")
    present = own.select("block_number", "digest", F.lit(True).alias("here")).distinct()
    counts = listed.join(present, ["block_number", "digest"], "left").groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.count_if(F.col("here").isNull()).alias("n_missing"))
    bad = failed_checkpoints(own).select(F.col("checkpoint_num").alias("block_number"), F.lit(True).alias("bad"))
    reason = (F.when(F.col("n_valid").isNull(), "no_checkpoint")
              .when(F.col("n_valid") == 0, "invalid_checkpoint")
              .when(F.col("bad"), "invalid_transaction")
              .when(F.col("n_missing") > 0, "missing_transaction"))
    return rows.join(tried, "block_number", "left").join(counts, "block_number", "left") \
        .join(bad, "block_number", "left").withColumn("reason", reason).select(
            "id", "block_number", "type", F.col("status").alias("old_status"),
            F.when(F.col("reason").isNull(), DONE).otherwise(FAILED).alias("new_status"), "reason",
            F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"))


def missing_checkpoints(spark: SparkSession, block_status: DataFrame, checkpoints: DataFrame,
                        lag: int = 10, lo: int | None = None) -> DataFrame:
    """Checkpoint numbers in [lo, head - lag] with no status row: a true
    set difference, so holes inside the range show too.  The two bounds
    are single aggregates; the range itself is generated in parallel."""
    lo_v = lo if lo is not None else block_status.agg(F.min("block_number")).first()[0]
    head = chain_head(checkpoints).first()[0]
    if lo_v is None or head is None or head - lag < lo_v:
        return spark.createDataFrame([], "block_number bigint")
    n = head - lag - lo_v + 1
    parts = max(1, min(10_000, n // 1_000_000 + 1))
    numbers = spark.range(lo_v, head - lag + 1, numPartitions=parts).select(F.col("id").alias("block_number"))
    known = block_status.select("block_number").distinct()
    return numbers.join(known, "block_number", "left_anti")


def reconcile_event_delivery(archived: DataFrame, delivered: DataFrame) -> DataFrame:
    """Faults between flattened archive events and the delivered topic, one
    row per event and fault: 'missing' (never delivered), 'orphan' (never
    archived), 'repeated', and 'altered' (a delivery differs in type, sender,
    package, payload or checkpoint).

    Contents are compared by hash and deliveries combined before the
    shuffle, so neither payloads nor an often repeated event move."""
    def content(kind: str, sender: str, package: str, payload: str, checkpoint: Column) -> Column:
        return F.sha2(F.to_json(F.struct(
            F.col(kind).alias("t"), F.col(sender).alias("s"), F.col(package).alias("p"), F.col(payload).alias("j"),
            checkpoint.alias("c"))), 256)

    a = archived.select("tx_digest", "event_seq", content(
        "event_type", "sender", "package_id", "parsed_json", F.col("checkpoint")).alias("content"))
    d = delivered.select(F.col("id.txDigest").alias("tx_digest"), as_long("id.eventSeq").alias("event_seq"), content(
        "type", "sender", "packageId", "parsedJson", as_long("checkpoint")).alias("copy")) \
        .where("tx_digest is not null and event_seq is not null") \
        .groupBy("tx_digest", "event_seq").agg(F.count(F.lit(1)).alias("deliveries"), F.min("copy").alias("lo"),
                                               F.max("copy").alias("hi"))
    j = a.join(d, ["tx_digest", "event_seq"], "full")
    gone, stray = F.col("deliveries").isNull(), F.col("content").isNull()
    differs = (F.col("lo") != F.col("content")) | (F.col("hi") != F.col("content"))
    faults = F.array(F.when(gone, "missing"), F.when(stray, "orphan"), F.when(F.col("deliveries") > 1, "repeated"),
                     F.when(differs, "altered"))
    return j.select("tx_digest", "event_seq", F.explode(F.array_compact(faults)).alias("fault"),
                    F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"))
