"""Chain-to-lake operators over landed checkpoints and transactions:
validation, flattening, event index, digest resolution, bloom filters
and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import (
    as_long, base_type, gas_total, is_json_object, positive_long, type_args, valid_day,
)
from chainlake.functions.bloom import WORDS, bloom_hex, key_bits, kind_key_bits

from chainlake.operators.dims import first_per_key

EVENT_KEY = ["tx_digest", "event_seq"]
#: Checkpoint numbers that share a row of a filter slice.
SEGMENT = 10_000
CHECKPOINT_ORDER = ["digest", "timestampMs", "datekey"]


def _missing(c) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def checkpoint_reasons(checkpoints: DataFrame) -> DataFrame:
    """Each checkpoint row with the first reason it is rejected, or null."""
    reason = (F.when(_missing("epoch"), "missing_epoch")
              .when(as_long("sequenceNumber").isNull(), "bad_sequence")
              .when(_missing("digest"), "missing_digest")
              .when(as_long("timestampMs").isNull(), "bad_time"))
    return checkpoints.withColumn("reject_reason", reason) \
        .withColumn("seq", as_long("sequenceNumber"))


def transaction_reasons(transactions: DataFrame) -> DataFrame:
    """Each transaction row with the first reason it is rejected, or null.

    One bad transaction fails every transaction of its checkpoint, which
    is a window over the checkpoint number: one shuffle, no self-join.
    Rows without a number are spread by a hash so they cannot pile up in
    a single partition.
    """
    num = as_long("checkpoint")
    own = (F.when(_missing("digest"), "missing_digest")
           .when(num.isNull(), "bad_checkpoint")
           .when(as_long("timestampMs").isNull(), "bad_time"))
    t = transactions.withColumn("checkpoint_num", num).withColumn("own_reason", own)
    spread = F.when(F.col("checkpoint_num").isNull(), F.xxhash64("digest", "timestampMs"))
    w = Window.partitionBy("checkpoint_num", spread)
    any_bad = F.max(F.col("own_reason").isNotNull().cast("int")).over(w) == 1
    return t.withColumn(
        "reject_reason",
        F.coalesce(F.col("own_reason"),
                   F.when(F.col("checkpoint_num").isNotNull() & any_bad, F.lit("failed_checkpoint"))),
    ).drop("own_reason")


def validate_records(checkpoints: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every checkpoint and transaction row, repeats included, labelled
    with its first rejection reason (null when it passes)."""
    c = checkpoint_reasons(checkpoints).select(
        F.lit("checkpoint").alias("kind"), F.col("sequenceNumber").alias("record_id"), "reject_reason")
    t = transaction_reasons(transactions).select(
        F.lit("transaction").alias("kind"), F.col("digest").alias("record_id"), "reject_reason")
    return c.unionByName(t)


def valid_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Checkpoint rows that pass validation, one per number."""
    return first_per_key(checkpoint_reasons(checkpoints).where(F.col("reject_reason").isNull()),
                         ["seq"], CHECKPOINT_ORDER)


def failed_checkpoints(transactions: DataFrame) -> DataFrame:
    """Numbers (``checkpoint_num``) of checkpoints that hold a bad transaction."""
    return transaction_reasons(transactions.select("digest", "checkpoint", "timestampMs")) \
        .where(F.col("reject_reason").isNotNull() & F.col("checkpoint_num").isNotNull()) \
        .select("checkpoint_num").distinct()


def accepted_transactions(checkpoints: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions that pass validation, whose checkpoint passes too and
    whose checkpoint has no bad transaction: one row per digest, with the
    source columns kept and the parsed numbers and UTC day added.

    Validation reads four narrow columns and settles which row stands for a
    digest; the full rows, with their events and object changes, then
    shuffle once, by digest."""
    good_numbers = checkpoint_reasons(checkpoints).where(F.col("reject_reason").isNull()) \
        .select(F.col("seq").alias("checkpoint_num")).distinct()
    ts = as_long("timestampMs")
    parsed = {"checkpoint_num": as_long("checkpoint"), "timestamp_ms": ts,
              "day": F.coalesce(valid_day("datekey"), F.to_date(F.timestamp_millis(ts)))}
    order = list(parsed)
    passing = transaction_reasons(transactions.select("digest", "checkpoint", "timestampMs", "datekey")) \
        .where(F.col("reject_reason").isNull()).join(good_numbers, "checkpoint_num", "left_semi")
    chosen = first_per_key(passing.withColumns(parsed).select("digest", *order), ["digest"], order) \
        .select("digest", F.struct(*order).alias("_chosen"))
    # An equality would become a join key and cost the full rows a second shuffle.
    rows = transactions.withColumns(parsed).join(chosen, "digest") \
        .where(F.struct(*order).between(F.col("_chosen"), F.col("_chosen"))).drop("_chosen")
    return first_per_key(rows, ["digest"], order).select(*transactions.columns, *order)


def quarantined_records(checkpoints: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rejected rows of both kinds as JSON text with their reason."""
    c = checkpoint_reasons(checkpoints).where(F.col("reject_reason").isNotNull()) \
        .select(F.lit("checkpoint").alias("kind"), F.col("sequenceNumber").alias("record_id"),
                "reject_reason",
                F.to_json(F.struct(*[F.col(x) for x in checkpoints.columns])).alias("record"))
    t = transaction_reasons(transactions).where(F.col("reject_reason").isNotNull()) \
        .select(F.lit("transaction").alias("kind"), F.col("digest").alias("record_id"),
                "reject_reason",
                F.to_json(F.struct(*[F.col(x) for x in transactions.columns])).alias("record"))
    return c.unionByName(t)


def archive_summary(archived: DataFrame, extra: tuple = ()) -> DataFrame:
    """Summary of archived transactions: numbers parsed, day key, event
    count and execution status, plus any ``extra`` columns."""
    return archived.select(
        "digest",
        as_long("checkpoint").alias("checkpoint"),
        F.col("datekey"),
        as_long("timestampMs").alias("timestamp_ms"),
        F.size("events").cast("int").alias("n_events"),
        F.col("effects.status.status").alias("status"),
        *extra,
    )


def flatten_events(transactions: DataFrame) -> DataFrame:
    """One row per event of the transaction archive.

    A null or zero event time takes the transaction's time; the checkpoint,
    day and gas of the transaction ride along.  A transaction archived
    twice gives each event once.
    """
    t = transactions.where(F.col("digest").isNotNull() & as_long("checkpoint").isNotNull())
    ev = t.select(
        as_long("checkpoint").alias("checkpoint"),
        valid_day("datekey").alias("datekey"),
        as_long("timestampMs").alias("tx_time"),
        F.col("effects.gasUsed").alias("gas_used"),
        F.explode("events").alias("e"),
    )
    return ev.select(
        F.col("e.id.txDigest").alias("tx_digest"),
        as_long("e.id.eventSeq").alias("event_seq"),
        "checkpoint", "datekey",
        F.col("e.packageId").alias("package_id"),
        F.col("e.transactionModule").alias("transaction_module"),
        F.col("e.sender").alias("sender"),
        F.col("e.type").alias("event_type"),
        F.col("e.parsedJson").alias("parsed_json"),
        F.coalesce(positive_long("e.timestampMs"), F.col("tx_time")).alias("timestamp_ms"),
        "gas_used",
    ).transform(lambda d: first_per_key(d, EVENT_KEY, ["checkpoint", "timestamp_ms", "datekey",
                                                       "event_type", "parsed_json"]))


def indexed_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Checkpoint rows with a digest and a number, one per number."""
    return checkpoints.select(
        as_long("sequenceNumber").alias("checkpoint_seq"),
        F.col("digest").alias("checkpoint_digest"),
        F.col("datekey").alias("date_key"),
    ).where(F.col("checkpoint_seq").isNotNull() & F.col("checkpoint_digest").isNotNull()) \
        .transform(lambda d: first_per_key(d, ["checkpoint_seq"], ["checkpoint_digest", "date_key"]))


def build_event_index(events: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Seven-column locator per event; day and block digest come from the
    checkpoint, so events of unknown checkpoints drop out.  Both sides
    shuffle on the checkpoint number."""
    cp = indexed_checkpoints(checkpoints)
    ev = events.select(F.col("checkpoint").alias("checkpoint_seq"), "tx_digest", "event_seq",
                       "package_id", "event_type")
    return ev.join(cp, "checkpoint_seq").select(
        "date_key", "checkpoint_digest", "checkpoint_seq", "tx_digest", "event_seq",
        "package_id", "event_type")


def checkpoint_transactions(checkpoints: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each checkpoint's distinct listed digests, flagged when no landed
    transaction carries that digest and checkpoint number."""
    listed = checkpoints.select(
        as_long("sequenceNumber").alias("checkpoint_seq"),
        F.explode(F.array_distinct("transactions")).alias("tx_digest"),
    ).where(F.col("checkpoint_seq").isNotNull()).distinct()
    landed = transactions.select(
        F.col("digest").alias("tx_digest"), as_long("checkpoint").alias("checkpoint_seq"),
    ).where(F.col("tx_digest").isNotNull() & F.col("checkpoint_seq").isNotNull()) \
        .distinct().withColumn("landed", F.lit(True))
    return listed.join(landed, ["checkpoint_seq", "tx_digest"], "left") \
        .select("checkpoint_seq", "tx_digest", F.coalesce("landed", F.lit(False)).alias("landed"))


def checkpoint_bits(events: DataFrame) -> DataFrame:
    """``checkpoint_seq, kind, bit``: the filter bits that a checkpoint's event
    types (kind 0) and package ids (kind 1) set.  A bit set by several keys
    comes several times.

    One scan of the events gives the distinct (checkpoint, kind, key), whose
    shuffle also serves the distinct keys that are hashed."""
    pairs = events.select(F.col("checkpoint").alias("checkpoint_seq"), F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("event_type").alias("key")),
        F.struct(F.lit(1).alias("kind"), F.col("package_id").alias("key"))))) \
        .where(F.col("key").isNotNull()).distinct()
    hashed = pairs.select("kind", "key").distinct().withColumn("bits", kind_key_bits("kind", "key"))
    return pairs.join(hashed, ["kind", "key"]).select("checkpoint_seq", "kind", F.explode("bits").alias("bit"))


def checkpoint_blooms(checkpoints: DataFrame, events: DataFrame) -> DataFrame:
    """Two 2048-bit filters per checkpoint, over event type text and over
    package ids.  Bits are OR-ed into words by one narrow aggregate, a
    checkpoint's words are put together by another, and checkpoints with no
    events get all-zero filters."""
    numbers = checkpoints.select(as_long("sequenceNumber").alias("checkpoint_seq")) \
        .where(F.col("checkpoint_seq").isNotNull()).distinct()
    mask = F.expr("shiftleft(cast(1 as bigint), bit % 64)")
    words = checkpoint_bits(events).groupBy("checkpoint_seq", "kind", F.floor(F.col("bit") / 64).cast("int").alias("word")) \
        .agg(F.bit_or(mask).alias("mask"))
    place = F.col("kind") * WORDS + F.col("word")
    filters = words.groupBy("checkpoint_seq").agg(F.map_from_entries(F.collect_list(F.struct(place, "mask"))).alias("words"))
    out = numbers.join(filters, "checkpoint_seq", "left")
    return out.select("checkpoint_seq", *(
        bloom_hex([F.try_element_at("words", F.lit(kind * WORDS + w)) for w in range(WORDS)]).alias(name)
        for kind, name in enumerate(("events_bloom", "packages_bloom"))))


def _bit_is_set(bloom: F.Column, bit: int) -> F.Column:
    byte_index = 255 - bit // 8
    pair = F.substring(bloom, 3 + 2 * byte_index, 2)
    return (F.conv(pair, 16, 10).cast("int").bitwiseAND(1 << (bit % 8))) != 0


def probe_checkpoints(blooms: DataFrame, keys: list[str], column: str = "events_bloom") -> DataFrame:
    """Checkpoints whose filter has all three bits of a key set, per key.

    The keys are parameters, so their bits are computed once here and the
    probe is a single filtered scan of the filter table."""
    matches = []
    for k in keys:
        bits = key_bits(k.encode("utf-8"))
        cond = F.lit(True)
        for b in bits:
            cond = cond & _bit_is_set(F.col(column), b)
        matches.append(F.when(cond, F.lit(k)))
    return blooms.select(F.explode(F.filter(F.array(*matches), lambda x: x.isNotNull())).alias("key"),
                         "checkpoint_seq")


def filter_slices(checkpoints: DataFrame, events: DataFrame) -> DataFrame:
    """The checkpoint filters stored by bit: ``kind, bit, segment, members``.

    ``members`` are the checkpoints of a segment of ``SEGMENT`` numbers whose
    filter has the bit set.  Sorted by bit, so a probe reads three slices and
    passes over the files and row groups of all others."""
    number = F.col("checkpoint_seq")
    landed = checkpoints.select(as_long("sequenceNumber").alias("checkpoint_seq"))
    return (checkpoint_bits(events).join(landed, "checkpoint_seq", "left_semi")
            .groupBy("kind", "bit", F.floor(number / SEGMENT).alias("segment"))
            .agg(F.sort_array(F.collect_set(number)).alias("members"))
            .repartitionByRange("kind", "bit", "segment").sortWithinPartitions("kind", "bit", "segment"))


def probe_slices(slices: DataFrame, keys: list[str]) -> DataFrame:
    """``key, checkpoint_seq``: checkpoints that may hold an event of exactly
    this type, those whose filter has all three bits of the key set.

    Reads the slices of the keys' bits and nothing of the archive."""
    wanted = [(key, bit) for key in keys for bit in sorted(set(key_bits(key.encode("utf-8"))))]
    asked = slices.sparkSession.createDataFrame(wanted, "key string, bit int")
    needed = asked.groupBy("key").agg(F.count(F.lit(1)).alias("bits"))
    found = slices.where((F.col("kind") == 0) & F.col("bit").isin(sorted({bit for _, bit in wanted}))) \
        .join(F.broadcast(asked), "bit").groupBy("key", "segment").agg(F.collect_list("members").alias("found"))
    common = F.aggregate("found", F.get("found", F.lit(0)), F.array_intersect)
    return found.join(F.broadcast(needed), "key").where(F.size("found") == F.col("bits")) \
        .select("key", F.explode(common).alias("checkpoint_seq"))


def daily_chain_activity(accepted: DataFrame) -> DataFrame:
    """Per UTC day of the accepted archive: transactions, failures, events,
    distinct senders and raw gas."""
    t = accepted.select(
        F.col("day").alias("datekey"),
        F.col("effects.status.status").alias("status"),
        F.size("events").alias("n_events"),
        F.get_json_object("transaction.data", "$.sender").alias("sender"),
        gas_total("effects.gasUsed").alias("gas"),
    )
    return t.groupBy("datekey").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(F.when(F.coalesce(F.col("status"), F.lit("")) != "success", 1).otherwise(0))
        .cast("bigint").alias("n_failed"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.countDistinct("sender").alias("n_senders"),
        F.sum("gas").cast("decimal(20,0)").alias("gas_total"),
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct senders per day and generic-free event type."""
    return events.groupBy("datekey", base_type("event_type").alias("base_type")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("sender").alias("n_senders"),
    )


def filter_txs_by_object(transactions: DataFrame, types: list[str]) -> DataFrame:
    """Transactions touching an object of a listed Move type (the type
    itself or any instantiation of it); an empty list keeps all."""
    t = transactions.where(F.col("digest").isNotNull())
    if types:
        def touches(o):
            cond = F.lit(False)
            for ty in types:
                cond = cond | (o["objectType"] == ty) | o["objectType"].startswith(ty + "<")
            return cond
        t = t.where(F.exists("objectChanges", touches))
    return first_per_key(t.select("digest", as_long("checkpoint").alias("checkpoint")), ["digest"],
                         ["checkpoint"])


def type_catalog(transactions: DataFrame) -> DataFrame:
    """Distinct object types with their base name and type arguments."""
    types = transactions.select(F.explode("objectChanges.objectType").alias("move_type")) \
        .where(F.col("move_type").isNotNull()).distinct()
    return types.select("move_type", base_type("move_type").alias("base"),
                        type_args("move_type").alias("type_args"))


def extract_events(events: DataFrame, prefixes: list[str], before: str) -> DataFrame:
    """Backfill extraction: flattened events whose type starts with a
    registered prefix, dated before a cutoff day (the bound applies to
    every prefix)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("event_type").startswith(p)
    return events.where(cond & (F.col("datekey") < F.lit(before).cast("date"))).select(
        "tx_digest", "event_seq", "checkpoint", "event_type", "parsed_json", "timestamp_ms")


def topic_records(events: DataFrame) -> DataFrame:
    """Keyed JSON records of flattened events: key 'checkpoint-digest',
    value the event as the topic carries it (wire numbers as text)."""
    value = F.to_json(F.struct(
        F.struct(F.col("tx_digest").alias("txDigest"),
                 F.col("event_seq").cast("string").alias("eventSeq")).alias("id"),
        F.col("package_id").alias("packageId"),
        F.col("transaction_module").alias("transactionModule"),
        F.col("sender"),
        F.col("event_type").alias("type"),
        F.col("parsed_json").alias("parsedJson"),
        F.col("timestamp_ms").cast("string").alias("timestampMs"),
        F.col("checkpoint").cast("string").alias("checkpoint"),
        F.col("gas_used").alias("gasUsed"),
    ))
    return events.select(
        F.concat(F.col("checkpoint").cast("string"), F.lit("-"), F.col("tx_digest")).alias("key"),
        "tx_digest", "event_seq", value.alias("value"))


def raw_pool_swaps(events: DataFrame, day: str, topic: str) -> DataFrame:
    """One day's multi-asset pool swaps in the 16-column raw trade layout,
    amounts unscaled and USD, fee and native price zero."""
    schema = ("pool_id string, issuer string, types_in array<string>, types_out array<string>, "
              "amounts_in array<string>, amounts_out array<string>")
    e = events.where((F.col("datekey") == F.lit(day).cast("date"))
                     & F.col("event_type").startswith(topic)
                     & is_json_object("parsed_json"))
    p = F.from_json("parsed_json", schema)
    return e.select(
        F.col("checkpoint").alias("block"),
        F.col("tx_digest").alias("tx_hash"),
        F.get(p["types_in"], 0).alias("from_token_address"),
        F.get(p["types_out"], 0).alias("to_token_address"),
        F.lit("").alias("sender_address"),
        p["issuer"].alias("origin_sender_address"),
        F.get(p["amounts_in"], 0).alias("quanlity_in"),
        F.get(p["amounts_out"], 0).alias("quanlity_out"),
        F.col("event_seq").cast("int").alias("log_index"),
        F.lit("AftermathFinance").alias("exchange_name"),
        F.col("timestamp_ms"),
        p["pool_id"].alias("pool_address"),
        F.lit(0.0).alias("amount_usd"),
        F.lit("SUI").alias("chain"),
        F.lit(0.0).alias("fee"),
        F.lit(0.0).alias("native_price"),
    )
