"""Candles, pool depth and delivery faults, against hand-made rows and brute force."""

from collections import defaultdict

from chainlake.operators import audit, markets
from chainlake.plans import jobs
from chainlake.sources import Lake
from tests.conftest import data_dir


def test_candles_follow_chain_order(spark):
    trades = spark.createDataFrame(
        [("t2", 0, 2, 5000, "A", "B", 1.0, 2.0, 8.0), ("t1", 0, 1, 4000, "A", "B", 2.0, 1.0, 6.0),
         ("t3", 0, 3, 3_600_000, "A", "B", 1.0, 0.0, 5.0), ("t4", 0, 4, None, "A", "B", 1.0, 1.0, 9.0)],
        "tx_hash string, log_index int, block long, timestamp_ms long, from_token_address string, "
        "to_token_address string, quanlity_in double, quanlity_out double, amount_usd double")
    got = {(r.token_address, r.hour.minute, r.n_trades): (r.open, r.high, r.low, r.close, r.volume_usd)
           for r in markets.candles(trades).collect()}
    assert sorted(got.values()) == [(3.0, 8.0, 3.0, 8.0, 14.0), (5.0, 5.0, 5.0, 5.0, 5.0), (6.0, 6.0, 4.0, 4.0, 14.0)]


def test_depth_equals_a_count_over_all_positions(spark):
    root = data_dir("sf0.01")
    lake = Lake(spark, root)
    pools = {r.pool for r in lake.pools.collect()}
    held = defaultdict(list)
    for p in lake.clmm_positions.dropDuplicates(["position"]).collect():
        if p.pool in pools and int(p.liquidity) > 0 and p.tick_lower < p.tick_upper:
            held[p.pool].append((p.tick_lower, p.tick_upper, int(p.liquidity)))
    want = {}
    for pool, ranges in held.items():
        ticks = sorted({t for lo, hi, _ in ranges for t in (lo, hi)})
        for a, b in zip(ticks, ticks[1:]):
            active = [x for lo, hi, x in ranges if lo <= a and hi >= b]
            want[pool, a, b] = (sum(active), len(active))
    rows = jobs.pool_liquidity_depth(spark, root).collect()
    assert {(r.pool, r.tick_from, r.tick_to): (int(r.liquidity), r.n_positions) for r in rows} == want
    current = [r.pool for r in rows if r.is_current]
    assert len(current) == len(set(current))


def test_delivery_faults(spark):
    archived = spark.createDataFrame(
        [(tx, 0, 1, "t", "s", "p", "{}") for tx in ("sound", "lost", "twice", "changed")],
        "tx_digest string, event_seq long, checkpoint long, event_type string, sender string, package_id string, "
        "parsed_json string")
    delivered = spark.createDataFrame(
        [((tx, seq), "t", "s", "p", payload, "1") for tx, seq, payload in (
            ("sound", "0", "{}"), ("twice", "0", "{}"), ("twice", "0", "{}"), ("changed", "0", "{}"),
            ("changed", "0", None), ("new", "0", "{}"), (None, "0", "{}"), ("sound", "x", "{}"))],
        "id struct<txDigest string, eventSeq string>, type string, sender string, packageId string, "
        "parsedJson string, checkpoint string")
    got = {tuple(r) for r in audit.reconcile_event_delivery(archived, delivered).collect()}
    assert got == {("lost", 0, "missing", 0), ("new", 0, "orphan", 1), ("twice", 0, "repeated", 2),
                   ("changed", 0, "repeated", 2), ("changed", 0, "altered", 2)}
