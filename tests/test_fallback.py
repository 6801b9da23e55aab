"""Prices passed on from trade to trade, on invented trades."""

import pytest

from chainlake.operators import fallback
from chainlake.operators import trades as tr

SCHEMA = ("row long, block long, tx_hash string, log_index int, sold string, bought string, quantity_in double, "
          "quantity_out double, open boolean, usd double")


def test_a_trade_far_larger_than_its_price_sources_settles(spark):
    trades = spark.createDataFrame(
        [(100, "t1", 0, "0x1", "0xa", 10.0, 5.0, 1_000), (102, "t2", 0, "0xb", "0xa", 1.0, 1e9, 1_000),
         (103, "t3", 0, "0xb", "0xc", 2.0, 8.0, 1_000), (200, "t4", 0, "0xb", "0xc", 2.0, 8.0, 1_000)],
        "block long, tx_hash string, log_index int, from_token_address string, to_token_address string, "
        "quanlity_in double, quanlity_out double, timestamp_ms long")
    base = spark.createDataFrame([("0x1", 1)], "token_address string, asset_id int")
    quotes = spark.createDataFrame([(1, 1_000, 2.0)], "asset_id int, timestamp_ms long, price double")
    found = {r.tx_hash: r for r in tr.propagate_fallback(trades, base, quotes).collect()}
    assert {k: r.value_rule for k, r in found.items()} == {
        "t1": "quote_in", "t2": "vwap_out", "t3": "vwap_out", "t4": "none"}
    # 0xa is worth 20 / 5; what t2 gave for it prices 0xb, and so t3.
    assert [found[k].amount_usd for k in ("t1", "t2", "t3", "t4")] == pytest.approx([20.0, 4e9, 8e9, 0.0])


def test_prices_cross_any_number_of_spans(spark):
    rows = [(0, 0, "q", 0, "0x1", "0xa", 1.0, 2.0, False, 6.0)]
    rows += [(i, 3 * i, f"t{i}", 0, "0xb", "0xa", 1.0, float(i), True, None) for i in range(1, 30)]
    rows += [(99, None, "n", 0, "0xb", "0xa", 1.0, 1.0, True, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.row: r for r in fallback.passed_on_prices(table, 1e-9, 5, 10, span_blocks=20).collect()}
    assert set(found) == set(range(1, 30))
    assert all(r.unit_price == pytest.approx(3.0) and r.hops == r.row for r in found.values())
