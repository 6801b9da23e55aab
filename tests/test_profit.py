"""Profits of traders against a plain fold over their trades."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from chainlake.operators.profit import _by_key, trader_pnl

SCHEMA = ("origin_sender_address string, block long, tx_hash string, log_index int, from_token_address string, "
          "to_token_address string, quanlity_in double, quanlity_out double, amount_usd double")


def folded(trades):
    state = defaultdict(lambda: {"held": 0.0, "cost": 0.0, "realised": 0.0, "unmatched": 0.0, "n_trades": 0})
    for who, _, _, _, sold, bought, q_in, q_out, usd in sorted(trades, key=lambda t: t[1:4]):
        s = state[who, sold]
        matched = min(q_in, s["held"])
        part = matched / s["held"] if matched else 0.0
        s["realised"] += usd * matched / q_in - s["cost"] * part
        s["unmatched"] += q_in - matched
        s["cost"] -= s["cost"] * part
        s["held"] -= matched
        s["n_trades"] += 1
        b = state[who, bought]
        b["held"] += q_out
        b["cost"] += usd
        b["n_trades"] += 1
    return state


def test_profit_equals_a_fold_also_for_a_trader_with_most_trades(spark):
    draw = random.Random(3)
    # Quantities are whole numbers, so that positions really close; one trader has two thirds of all trades.
    trades = [(draw.choice(["bot", "bot", "bot", "bot", "a", "b"]), draw.randrange(80_000), f"t{i}", draw.randrange(3),
               *draw.sample(["0x1", "0x2", "0x3"], 2), float(draw.randint(1, 9)), float(draw.randint(1, 9)),
               float(draw.randint(1, 500))) for i in range(3000)]
    ignored = [("a", 1, "n", 0, "0x1", "0x2", 1.0, 1.0, 0.0), (None, 1, "n", 1, "0x1", "0x2", 1.0, 1.0, 5.0)]
    table = spark.createDataFrame(trades + ignored, SCHEMA).repartition(5)
    prices = spark.createDataFrame([("0x1", 20.0), ("0x2", 30.0)], "token_address string, price double")
    rows = trader_pnl(table, prices).collect()
    want = folded(trades)
    assert {(r.trader, r.token) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        expected = want[r.trader, r.token]
        for name, value in expected.items():
            assert r[name] == pytest.approx(value, abs=1e-6), name
        if r.held and r.price:
            assert r.open_profit == pytest.approx(r.held * r.price - r.cost)
        else:
            assert r.open_profit == (None if r.held else 0.0)


def test_rows_of_a_group_may_come_in_several_batches():
    batches = [pa.record_batch({"k": ["a", "a"], "v": [1, 2]}), pa.record_batch({"k": ["a", "b"], "v": [3, 4]})]
    run = _by_key(["k"], ["v"], lambda rows: {"total": sum(v for v, in rows)},
                  pa.schema([("k", pa.string()), ("total", pa.int64())]))
    assert [row for batch in run(iter(batches)) for row in batch.to_pylist()] == [
        {"k": "a", "total": 6}, {"k": "b", "total": 4}]
