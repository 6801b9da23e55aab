"""Streams equal their batch form, and a restart adds nothing."""

import json
import tempfile
from pathlib import Path

import pytest

from chainlake.operators import chain, ledgers
from chainlake.plans import jobs
from chainlake.sources import Lake
from chainlake.sources.schemas import CHECKPOINT_DDL, EVENT_DDL, TRANSACTION_DDL
from chainlake.streaming import jobs as sj
from chainlake.streaming.runner import append_keyed, read_spans, spans_of
from tests.conftest import data_dir


def keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fanout_index_equals_batch_and_restart_is_idempotent(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="fanout-")
    first = keys(sj.stream_chain_fanout(spark, root, out), ["checkpoint_seq", "tx_digest", "event_seq"])
    again = keys(sj.stream_chain_fanout(spark, root, out), ["checkpoint_seq", "tx_digest", "event_seq"])
    batch = keys(jobs.build_event_index(spark, root), ["checkpoint_seq", "tx_digest", "event_seq"])
    assert first == again == batch
    valid = chain.valid_checkpoints(Lake(spark, root).checkpoints).selectExpr("seq as checkpoint_seq")
    assert keys(spark.read.parquet(f"{out}/checkpoints"), ["checkpoint_seq"]) == keys(valid, ["checkpoint_seq"])


def test_dedupe_stream_keeps_one_per_key(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="dedupe-")
    got = sj.stream_dedupe_events(spark, root, out)
    again = sj.stream_dedupe_events(spark, root, out)
    k = ["checkpoint", "tx_digest", "event_seq"]
    assert got.count() == got.select(*k).distinct().count() == again.count()
    src = spark.read.parquet(f"{root}/chain_events.parquet").selectExpr(
        "cast(checkpoint as bigint) as checkpoint", "id.txDigest as tx_digest",
        "cast(id.eventSeq as bigint) as event_seq").distinct()
    assert got.count() == src.count()


def event(tx, seq, checkpoint, kind="0x9::a::B", payload="{}", time="1714600000000"):
    """A made-up delivery."""
    return {"id": {"txDigest": tx, "eventSeq": seq}, "type": kind, "checkpoint": checkpoint, "sender": "0x5",
            "parsedJson": payload, "timestampMs": time, "gasUsed": {}}


def deliver(spark, root, events):
    spark.createDataFrame(events, EVENT_DDL).coalesce(1).write.mode("append").parquet(f"{root}/chain_events.parquet")


def test_late_copies_are_dropped_by_keyed_state(spark, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    odd = [event("t1", "0", "n/a"), event(None, "0", "7"), event("t1", None, "7"), event("t1", "0", "7")]
    deliver(spark, root, odd + odd[:1])
    assert sj.stream_dedupe_events(spark, root, out).count() == 4
    deliver(spark, root, odd)
    deliver(spark, root, [event("t2", "0", "900000000"), *odd])
    got = sj.stream_dedupe_events(spark, root, out, max_files_per_trigger=1)
    assert got.count() == 5 and got.where("tx_digest = 't2'").count() == 1
    assert list((tmp_path / "out/_checkpoint/state").rglob("*.changelog"))


def test_the_source_stream_resumes_after_a_checkpoint(spark, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    deliver(spark, root, [event("a", "1", "10"), event("b", "x", "11"), event("c", "2", "12", time=None), event("d", "0", "n/a")])
    assert sorted(map(tuple, sj.stream_source(spark, root, out, after=10).select(
        "tx_digest", "event_seq", "checkpoint", "timestamp_ms").collect())) == [
            ("b", None, 11, 1714600000000), ("c", 2, 12, None)]
    deliver(spark, root, [event("e", "3", "13"), event("f", "3", "9")])
    assert keys(sj.stream_source(spark, root, out, after=10), ["tx_digest"]) == [("b",), ("c",), ("e",)]


def test_the_archive_stream_files_records_by_their_own_day(spark, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    day = 86_400_000
    deliver(spark, root, [event("a", "0", "1", time=str(20_000 * day)), event("a", "0", "1", time=str(20_000 * day)),
                          event("b", "0", "2", time="0"), event("c", "0", "3", time=None)])
    sj.stream_archive(spark, root, out)
    # A record that comes late still goes to the day it happened.
    deliver(spark, root, [event("late", "5", "1", time=str(20_000 * day - 1)), event("bad", "0", "1", time="soon")])
    stored = sj.stream_archive(spark, root, out)
    assert sorted((str(r.day), r.tx_digest, r.event_seq) for r in stored.collect()) == [
        ("2024-10-03", "late", 5), ("2024-10-04", "a", 0), ("2024-10-04", "a", 0)]
    dead = spark.read.json(f"{out}/dead_letter").collect()
    assert sorted(json.loads(r.record)["id"]["txDigest"] for r in dead) == ["b", "bad", "c"]
    assert {r.reason for r in dead} == {"no_time"}


def test_appends_open_only_their_own_spans(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "id string, block long"
    for rows in ([("a", 1), (None, 2), ("old", 50_000)], [("a", 1), (None, 2), ("b", None)], [("b", None), ("c", 3)]):
        batch = spark.createDataFrame(rows, schema)
        append_keyed(batch, path, ["id", "block"], "block", spans_of(batch, "block"))
        # A folder that no later batch touches may even be unreadable.
        for file in (tmp_path / "table/span=5").glob("part-*"):
            file.write_bytes(b"unreadable")
    assert sorted(map(str, read_spans(spark, path, [0, -1, 77], schema).collect())) == sorted(
        map(str, spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("c", 3)], schema).collect()))


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """The small lake with its events dealt over several files, so that events
    of one transaction and of neighbouring blocks arrive in different batches."""
    source, root = Path(data_dir("sf0.001")), tmp_path_factory.mktemp("scattered")
    for table in source.glob("*.parquet"):
        if table.stem != "chain_events":
            (root / table.name).symlink_to(table)
    spark.read.parquet(str(source / "chain_events.parquet")).repartition(3, "type", "id.eventSeq") \
        .write.parquet(str(root / "chain_events.parquet"))
    return str(root)


def values(df):
    return {(r.tx_hash, r.log_index): r.amount_usd for r in df.select("tx_hash", "log_index", "amount_usd").collect()}


def test_trades_have_their_batch_values_whatever_the_batches(spark, scattered, tmp_path):
    want = values(jobs._valued(spark, scattered))
    got = values(sj.stream_trades(spark, scattered, str(tmp_path / "out"), max_files_per_trigger=1))
    assert len(list((tmp_path / "out/revisions").glob("batch=*"))) > 1
    assert got == pytest.approx(want) and any(want.values())


def test_lending_rows_find_partners_of_other_batches(spark, scattered, tmp_path):
    want = keys(jobs.defi_ledgers(spark, scattered), ["ledger", "id"])
    got = keys(sj.stream_ledgers(spark, scattered, str(tmp_path / "out"), max_files_per_trigger=1), ["ledger", "id"])
    assert got == want


def test_a_reward_before_its_unlock_event_gets_its_position(spark, tmp_path):
    source, root = Path(data_dir("sf0.001")), tmp_path / "lake"
    root.mkdir()
    for table in source.glob("*.parquet"):
        if table.stem != "chain_events":
            (root / table.name).symlink_to(table)
    harvest = next(h for h in ledgers.HANDLERS if h.name == "aftermath_harvest")
    reward = event("t", "3", "31000001", harvest.topic, json.dumps(
        {"harvester": "0x5", "reward_types": ["0x2::sui::SUI"], "reward_amounts": ["5000000000"]}))
    unlock = event("t", "1", "31000001", harvest.sibling, json.dumps({"staked_position_id": "0xabc"}))
    found = []
    for delivery in (reward, unlock, reward):
        deliver(spark, root, [delivery])
        rows = sj.stream_ledgers(spark, str(root), str(tmp_path / "out"), max_files_per_trigger=1)
        found.append([r.position for r in rows.where("ledger = 'defi_stake'").collect()])
    batch = jobs.defi_ledgers(spark, str(root)).where("ledger = 'defi_stake'").collect()
    assert found == [[""], ["0xabc"], ["0xabc"]] and [r.position for r in batch] == ["0xabc"]


def test_late_trades_count_in_their_price_window(spark, tmp_path):
    day = 86_400_000
    for i, rows in enumerate([[("a", 0, 10.0), ("b", 3 * day, 5.0)], [("c", 1000, 30.0)]]):
        spark.createDataFrame([(tx, 0, 1, ms, usd, "0x2", "0x3", 1.0, 2.0) for tx, ms, usd in rows],
                              "tx_hash string, log_index int, block long, ms long, amount_usd double, "
                              "from_token_address string, to_token_address string, quanlity_in double, "
                              "quanlity_out double") \
            .selectExpr("*", "timestamp_millis(ms) as timestamp").coalesce(1).write.mode("append") \
            .parquet(str(tmp_path / "trades"))
    out = str(tmp_path / "out")
    for _ in range(2):
        feed = sj.stream_price_feed(spark, out, str(tmp_path / "trades"), max_files_per_trigger=1)
        assert {(r.token_address, r.timestamp): (r.price, r.n_legs) for r in feed.collect()} == {
            ("0x2", 0): (20.0, 2), ("0x3", 0): (10.0, 2), ("0x2", 3 * day): (5.0, 1), ("0x3", 3 * day): (2.5, 1)}


def test_a_bad_transaction_of_another_batch_fails_its_checkpoint(spark, tmp_path):
    root = tmp_path / "lake"
    checkpoints = [{"epoch": "1", "sequenceNumber": n, "digest": n, "timestampMs": "1"} for n in "12"]
    spark.createDataFrame(checkpoints, f"{CHECKPOINT_DDL}, datekey string").write.parquet(str(root / "checkpoints.parquet"))
    for tx, number, time in (("a", "1", "5"), ("b", "2", "5"), ("c", "1", "never")):
        spark.createDataFrame([{"digest": tx, "checkpoint": number, "timestampMs": time, "events": []}],
                              f"{TRANSACTION_DDL}, datekey string").coalesce(1) \
            .write.mode("append").parquet(str(root / "transactions.parquet"))
    out = str(tmp_path / "out")
    sj.stream_chain_fanout(spark, str(root), out, max_files_per_trigger=1)
    assert keys(sj.accepted_so_far(spark, out), ["digest"]) == [("b",)]
