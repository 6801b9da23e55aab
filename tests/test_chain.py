"""Validation, flattening, blooms and digest resolution on hand rows."""
from chainlake.operators import chain
from chainlake.sources.schemas import CHECKPOINT_DDL, TRANSACTION_DDL

GAS = {"computationCost": "1", "storageCost": "2", "storageRebate": "3", "nonRefundableStorageFee": "4"}


def cp(seq, digest="cd", epoch="1", ts="1700000000000", txs=()):
    return (epoch, seq, digest, ts, "p", "1", {}, list(txs), [], "sig", "2023-11-14")


def tx(digest, checkpoint, ts="1700000000000", events=()):
    evs = [({"txDigest": digest, "eventSeq": str(i)}, "0x3", "m", "0xs", t, "{}", "", ets)
           for i, (t, ets) in enumerate(events)]
    return (digest, ts, checkpoint, ('{"sender": "0xs"}', "sig"),
            ("v1", ("success",), "1", digest, GAS, "0xg", "ed", []), evs, [], [], "2023-11-14")


def frames(spark, cps, txs):
    c = spark.createDataFrame(cps, CHECKPOINT_DDL + ", datekey string")
    t = spark.createDataFrame(txs, TRANSACTION_DDL + ", datekey string")
    return c, t


def test_validation_reasons(spark):
    c, t = frames(spark, [cp("1"), cp("n/a"), cp("2", epoch=""), cp("3", digest=None), cp("4", ts=None)],
                  [tx("a", "1"), tx("b", "1", ts=None), tx(None, "2"), tx("c", "x"), tx("d", "5"), tx("", "5")])
    got = {(r.kind, r.record_id, r.reject_reason) for r in chain.validate_records(c, t).collect()}
    assert ("checkpoint", "n/a", "bad_sequence") in got
    assert ("checkpoint", "2", "missing_epoch") in got
    assert ("checkpoint", "3", "missing_digest") in got
    assert ("checkpoint", "4", "bad_time") in got
    assert ("transaction", "a", "failed_checkpoint") in got
    assert ("transaction", "b", "bad_time") in got
    assert ("transaction", "c", "bad_checkpoint") in got
    assert ("transaction", "d", "failed_checkpoint") in got
    assert ("transaction", "", "missing_digest") in got


def test_accepted_needs_valid_checkpoint(spark):
    c, t = frames(spark, [cp("1"), cp("2", epoch="")], [tx("a", "1"), tx("a", "1"), tx("b", "2")])
    acc = chain.accepted_transactions(c, t).collect()
    assert [r.digest for r in acc] == ["a"]


def test_flatten_fills_event_time(spark):
    _, t = frames(spark, [], [tx("a", "7", ts="1700000000005",
                                 events=[("0x3::v::E", "0"), ("0x3::v::E<X>", None), ("0x3::v::F", "1700000000009")])])
    rows = {r.event_seq: r for r in chain.flatten_events(t).collect()}
    assert rows[0].timestamp_ms == 1700000000005 and rows[1].timestamp_ms == 1700000000005
    assert rows[2].timestamp_ms == 1700000000009 and rows[2].checkpoint == 7


def test_an_indexed_probe_reads_three_slices_and_finds_what_the_filters_hold(spark, tmp_path):
    from chainlake.plans import jobs
    from chainlake.sources import Lake
    from tests.conftest import data_dir
    root = data_dir("sf0.01")
    lake = Lake(spark, root)
    events = chain.flatten_events(lake.transactions)
    keys = [r[0] for r in events.select("event_type").distinct().orderBy("event_type").limit(12).collect()] + ["never", ""]
    blooms = chain.checkpoint_blooms(lake.checkpoints, events)
    want = {(r.key, r.checkpoint_seq) for r in chain.probe_checkpoints(blooms, keys).collect()}
    index = spark.read.parquet(jobs.write_filter_index(spark, root, str(tmp_path / "index")))
    probe = chain.probe_slices(index, keys)
    got = [(r.key, r.checkpoint_seq) for r in probe.collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    plan = chain.probe_slices(index, keys[:1])._jdf.queryExecution().executedPlan().toString()
    assert "In(bit" in plan and "transactions.parquet" not in plan


def test_checkpoint_transactions(spark):
    c, t = frames(spark, [cp("1", txs=["a", "a", "b"]), cp("2", txs=[])], [tx("a", "1"), tx("b", "9")])
    got = sorted((r.checkpoint_seq, r.tx_digest, r.landed) for r in chain.checkpoint_transactions(c, t).collect())
    assert got == [(1, "a", True), (1, "b", False)]
