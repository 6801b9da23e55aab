"""Swap decoding and valuation on hand-built events."""

import json

import pytest
from pyspark.sql import functions as F

from chainlake import registry as R
from chainlake.operators import trades as tr
from chainlake.sources.schemas import EVENT_DDL

GAS = {"computationCost": "1000000000", "storageCost": "0", "storageRebate": "0",
       "nonRefundableStorageFee": "0"}
POOL = "0xpool1"
USDC = "0xaaa::usdc::USDC"
COIN = "0xbbb::coin::COIN"


def event(digest, seq, etype, payload, checkpoint=100, ts=1_700_000_000_000, sender="0xsender"):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return ({"txDigest": digest, "eventSeq": str(seq)}, "0xpkg", "m", sender, etype, text, "",
            None if ts is None else str(ts), str(checkpoint), GAS, "2023-11-14")


@pytest.fixture
def dims(spark):
    pools = spark.createDataFrame(
        [("p1", POOL, "0x0002::sui::SUI", 9, USDC, 6, 0.003, "CETUS", "SUI", "lp", "1", "1", 0, [])],
        "id string, pool string, token0 string, token0_decimal int, token1 string, token1_decimal int, "
        "fee double, exchange_name string, chain string, lp_type string, lp_supply string, sqrt_price string, "
        "tick int, reserves array<struct<coin_type:string,amount:string>>")
    tokens = spark.createDataFrame(
        [("t1", "0x2::sui::SUI", "SUI", "Sui", 9), ("t2", USDC, "USDC", "USD Coin", 6),
         ("t3", COIN, "COIN", "Coin", 0), ("t4", "0x0bbb::coin::COIN", "COIN", "Coin", 3)],
        "id string, token_address string, token_symbol string, token_name string, token_decimals int")
    base = spark.createDataFrame([(R.NATIVE_COIN, 1)], "token_address string, asset_id int")
    quotes = spark.createDataFrame([(1, 1_700_000_000_000, 2.0), (1, 1_700_000_600_000, 4.0)],
                                   "asset_id int, timestamp_ms bigint, price double")
    return pools, tokens, base, quotes


def test_cetus_decoder(spark, dims):
    pools, tokens, _, _ = dims
    cetus = R.SWAP_TOPICS["cetus"]
    rows = [
        event("d1", 0, cetus, {"atob": True, "pool": POOL, "amount_in": "2000000000", "amount_out": "5000000n"}),
        event("d1", 0, cetus, {"atob": True, "pool": POOL, "amount_in": "2000000000", "amount_out": "5000000n"}),
        event("d2", 1, cetus, {"atob": False, "pool": POOL, "amount_in": "1000000", "amount_out": "500000000"}),
        event("d3", 0, cetus, {"atob": True, "pool": "0xnope", "amount_in": "1", "amount_out": "1"}),
        event("d4", 0, cetus, '{"atob": true, "pool": "0xpool1", "amount_in": "1"'),  # truncated on purpose
        event("d5", 0, cetus + "V2Debug", {"pool": POOL}),
    ]
    ev = spark.createDataFrame(rows, EVENT_DDL)
    out = {r.tx_hash: r for r in tr.swaps(ev, pools, tokens, ["cetus"]).collect()}
    assert set(out) == {"d1", "d2"}
    assert out["d1"].from_token_address == "0x2::sui::SUI" and out["d1"].to_token_address == USDC
    assert out["d1"].quanlity_in == 2.0 and out["d1"].quanlity_out == 5.0
    assert out["d2"].from_token_address == USDC and out["d2"].quanlity_in == 1.0
    assert out["d2"].quanlity_out == 0.5 and out["d2"].exchange_name == "CETUS"


def test_flowx_decimals_from_tokens(spark, dims):
    pools, tokens, _, _ = dims
    t = R.SWAP_TOPICS["flowx_v2"]
    rows = [event("f1", 0, t, {"user": "0xu", "coin_x": "bbb::coin::COIN", "coin_y": "2::sui::SUI",
                                "amount_x_in": "0", "amount_y_in": "3000000000", "amount_x_out": "7",
                                "amount_y_out": "0"}),
            event("f2", 0, t, {"user": "0xu", "coin_x": "ccc::x::X", "coin_y": "2::sui::SUI",
                                "amount_x_in": "5000000000", "amount_y_in": "0", "amount_x_out": "0",
                                "amount_y_out": "1000000000"})]
    out = {r.tx_hash: r for r in tr.swaps(spark.createDataFrame(rows, EVENT_DDL), pools, tokens,
                                           ["flowx_v2"]).collect()}
    # reverse: sold y (SUI, 9 decimals) for x (COIN, 0 decimals: smallest id wins and 0 stays 0)
    assert out["f1"].from_token_address == "0x2::sui::SUI" and out["f1"].quanlity_in == 3.0
    assert out["f1"].to_token_address == COIN and out["f1"].quanlity_out == 7.0
    # unknown token: 9 decimals
    assert out["f2"].from_token_address == "0xccc::x::X" and out["f2"].quanlity_in == 5.0
    assert out["f2"].origin_sender_address == "0xu" and out["f2"].pool_address == "FlowX"


SUI = "0x2::sui::SUI"
# Handler, type arguments, payload and what it means: wallet, pool, sold token and amount, bought token and amount.
SWAPS = [
    ("turbos", "", {"pool": POOL, "a_to_b": True, "amount_a": "2000000000", "amount_b": "5000000"},
     ("0xsender", POOL, SUI, 2.0, USDC, 5.0)),
    ("turbos", "", {"pool": POOL, "a_to_b": False, "amount_a": "2000000000", "amount_b": "5000000"},
     ("0xsender", POOL, USDC, 5.0, SUI, 2.0)),
    ("flowx_v3", "", {"pool_id": POOL, "sender": "0xu", "x_for_y": True, "amount_x": "1000000000", "amount_y": "4000000"},
     ("0xu", POOL, SUI, 1.0, USDC, 4.0)),
    ("flowx_v3", "", {"pool_id": POOL, "sender": "0xu", "x_for_y": False, "amount_x": "1000000000", "amount_y": "4000000"},
     ("0xu", POOL, USDC, 4.0, SUI, 1.0)),
    ("aftermath_router", "", {"swapper": "0xu", "type_in": "aaa::usdc::USDC", "amount_in": "3000000", "type_out": "2::sui::SUI",
                              "amount_out": "1500000000"}, ("0xu", "AftermathFinance", USDC, 3.0, SUI, 1.5)),
    ("aftermath_router", "", {"swapper": "0xu", "type_in": "0002::sui::SUI", "amount_in": "1500000000", "type_out": "bbb::coin::COIN",
                              "amount_out": "8"}, ("0xu", "AftermathFinance", SUI, 1.5, COIN, 8.0)),
    ("aftermath_pool", "", {"pool_id": "0xother", "issuer": "0xu", "types_in": ["aaa::usdc::USDC"], "amounts_in": ["1000000"],
                            "types_out": ["2::sui::SUI"], "amounts_out": ["500000000"]}, ("0xu", "0xother", USDC, 1.0, SUI, 0.5)),
    ("aftermath_pool", "", {"pool_id": "0xother", "issuer": "0xu", "types_in": ["2::sui::SUI"], "amounts_in": ["500000000"],
                            "types_out": ["ccc::x::X"], "amounts_out": ["7000000000"]}, ("0xu", "0xother", SUI, 0.5, "0xccc::x::X", 7.0)),
    ("suiswap", f"<{SUI}, {USDC}>", {"x_to_y": True, "in_amount": "1000000000", "out_amount": "2000000"},
     ("0xsender", "SuiSwap", SUI, 1.0, USDC, 2.0)),
    ("suiswap", f"<{SUI}, {USDC}>", {"x_to_y": False, "in_amount": "2000000", "out_amount": "1000000000"},
     ("0xsender", "SuiSwap", USDC, 2.0, SUI, 1.0)),
    ("bluemove", f"<{SUI}, {USDC}>", {"pool_id": "0xp", "user": "0xu", "amount_x_in": "3000000000", "amount_y_in": "0",
                                      "amount_x_out": "0", "amount_y_out": "9000000"}, ("0xsender", "0xp", SUI, 3.0, USDC, 9.0)),
    ("bluemove", f"<{SUI}, {USDC}>", {"pool_id": "0xp", "user": "0xu", "amount_x_in": "0", "amount_y_in": "9000000",
                                      "amount_x_out": "3000000000", "amount_y_out": "0"}, ("0xsender", "0xp", USDC, 9.0, SUI, 3.0)),
]


def test_every_decoder_in_both_directions(spark, dims):
    pools, tokens, _, _ = dims
    rows = [event(f"t{i}", i, R.SWAP_TOPICS[name] + args, payload) for i, (name, args, payload, _) in enumerate(SWAPS)]
    got = {r.log_index: r for r in tr.swaps(spark.createDataFrame(rows, EVENT_DDL), pools, tokens).collect()}
    assert len(got) == len(SWAPS)
    for i, (name, _, _, (wallet, pool, sold, q_in, bought, q_out)) in enumerate(SWAPS):
        r = got[i]
        assert (r.handler, r.exchange_name, r.block, r.tx_hash) == (name, R.SWAP_EXCHANGES[name], 100, f"t{i}")
        assert (r.origin_sender_address, r.pool_address, r.from_token_address, r.to_token_address) == (wallet, pool, sold, bought)
        assert (r.quanlity_in, r.quanlity_out) == pytest.approx((q_in, q_out))
        assert r.sender_address == ("0xu" if name == "bluemove" else "")


def test_valuation_rules(spark, dims):
    pools, tokens, base, quotes = dims
    cols = "block bigint, tx_hash string, log_index int, from_token_address string, " \
           "to_token_address string, quanlity_in double, quanlity_out double, timestamp_ms bigint"
    t0 = 1_700_000_000_000
    trades = spark.createDataFrame([
        (10, "a", 0, R.NATIVE_COIN, USDC, 3.0, 6.0, t0 + 100_000),    # sold base: 3 × 2.0
        (10, "b", 0, USDC, R.NATIVE_COIN, 8.0, 1.0, t0 + 500_000),    # bought base: 1 × 4.0
        (12, "c", 0, COIN, USDC, 10.0, 2.0, t0),                      # bought USDC: vwap_out 1.0 × 2
        (16, "d", 0, COIN, USDC, 10.0, 2.0, t0),                      # donors 5 blocks back: none
        (11, "e", 0, USDC, COIN, 4.0, 9.0, t0),                       # sold USDC: vwap_in 0.5 × 4
    ], cols)
    v = {r.tx_hash: r for r in tr.value_trades(trades, base, quotes).collect()}
    assert v["a"].amount_usd == pytest.approx(6.0) and v["a"].value_rule == "quote_in"
    assert v["b"].amount_usd == pytest.approx(4.0) and v["b"].value_rule == "quote_out"
    assert v["c"].amount_usd == pytest.approx(2.0) and v["c"].value_rule == "vwap_out"
    assert v["d"].amount_usd == 0.0 and v["d"].value_rule == "none"
    assert v["e"].amount_usd == pytest.approx(2.0) and v["e"].value_rule == "vwap_in"


def test_trailing_vwap_top_ten_and_window(spark):
    cols = "block bigint, tx_hash string, log_index int, from_token_address string, " \
           "to_token_address string, quanlity_in double, quanlity_out double, amount_usd double"
    rows = [(100 - (i % 5), f"t{i:02d}", 0, "X", "T", 1.0, 1.0, float(i + 1)) for i in range(11)]
    rows.append((95, "old", 0, "X", "T", 1.0, 1.0, 1000.0))   # block h-5 is outside (h-5, h]
    donors = spark.createDataFrame(rows, cols)
    got = {r.h: r for r in tr.trailing_vwap(donors, "out").collect()}
    ranked = sorted([r for r in rows if 96 <= r[0] <= 100], key=lambda r: (-r[0], r[1], r[2]))[:10]
    assert got[100].n_donors == 10
    assert got[100].vwap == pytest.approx(sum(r[7] for r in ranked) / sum(r[6] for r in ranked))


def test_gas_fee_repeats_per_row(spark, dims):
    _, _, base, quotes = dims
    df = spark.createDataFrame([("x", 0, 1_700_000_100_000, GAS), ("x", 1, 1_700_000_400_000, GAS)],
                               "tx string, seq int, timestamp_ms bigint, gas_used map<string,string>")
    out = {r.seq: r for r in tr.attach_gas_fee(df, base, quotes).collect()}
    assert out[0].native_price == 2.0 and out[0].fee == pytest.approx(2.0)
    assert out[1].native_price == 4.0 and out[1].fee == pytest.approx(4.0)


def test_dedupe_and_resume(spark):
    df = spark.createDataFrame([("a", 0, 5.0, "id2", 31499999), ("a", 0, 9.0, "id3", 31499999),
                                ("a", 0, 9.0, "id1", 31499999), ("b", 0, None, "id4", 31600000)],
                               "tx_hash string, log_index int, amount_usd double, id string, block bigint")
    kept = {r.tx_hash: r.id for r in tr.dedupe_trades(df).collect()}
    assert kept == {"a": "id1", "b": "id4"}
    r = tr.resume_points(df, 31500000).first()
    assert (r.live_from, r.backfill_from) == (31600000, 31499999)
    empty = tr.resume_points(df.limit(0), 31500000).first()
    assert (empty.live_from, empty.backfill_from) == (10000, 0)
