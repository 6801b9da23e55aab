"""Every DeFi handler on a hand-built event, and the ledger rules."""

import json

import pytest
from pyspark.sql import functions as F

from chainlake import registry as R
from chainlake.operators import ledgers as L
from chainlake.sources.schemas import EVENT_DDL

POOL = "0xpool1"
A = "0xaaa::a::A"
B = "0xbbb::b::B"
T0 = 1_700_000_000_000
GAS = {"computationCost": "1000000000", "storageCost": "0", "storageRebate": "0",
       "nonRefundableStorageFee": "0"}


def ev(digest, seq, etype, payload, sender="0xowner", ts=T0):
    return ({"txDigest": digest, "eventSeq": str(seq)}, "0xpkg", "m", sender, etype,
            json.dumps(payload) if not isinstance(payload, str) else payload, "", str(ts), "500", GAS,
            "2023-11-14")


name = {"name": "aaa::a::A"}
PAYLOADS = {
    "cetus_open": {"pool": POOL, "position": "0xpos", "tick_lower": {"bits": 4294967286},
                   "tick_upper": {"bits": 20}},
    "cetus_add": {"pool": POOL, "position": "0xpos", "tick_lower": {"bits": 4294899320},
                  "tick_upper": {"bits": 20}, "amount_a": "2000", "amount_b": "3000000"},
    "cetus_remove": {"pool": POOL, "position": "0xpos", "tick_lower": {"bits": 1}, "tick_upper": {"bits": 2},
                     "amount_a": "1000", "amount_b": "0"},
    "cetus_fee": {"pool": POOL, "position": "0xpos", "amount_a": "10", "amount_b": "20"},
    "cetus_close": {"pool": POOL, "position": "0xpos"},
    "turbos_mint": {"pool": POOL, "amount_a": "1000", "amount_b": "1000000",
                    "tick_lower_index": {"bits": 5}, "tick_upper_index": {"bits": 9}},
    "turbos_decrease": {"pool": POOL, "amount_a": "1000", "amount_b": "1000000"},
    "turbos_reward": {"pool": POOL, "amount": "1000", "reward_index": "1"},
    "kriya_add": {"pool_id": POOL, "amount_x": "1000", "amount_y": "1000000", "lsp_minted": "77"},
    "kriya_remove": {"pool_id": POOL, "amount_x": "1000", "amount_y": "1000000", "lsp_burned": "7"},
    "flowx_add": {"coin_x": "aaa::a::A", "coin_y": "bbb::b::B", "amount_x": "1000", "amount_y": "5",
                  "liquidity": "9"},
    "flowx_remove": {"coin_x": "aaa::a::A", "coin_y": "bbb::b::B", "amount_x": "1000", "amount_y": "5",
                     "liquidity": "9"},
    "bluemove_add": {"pool_id": "0xbm", "token_x_name": "aaa::a::A", "token_y_name": "bbb::b::B",
                     "token_x_amount_in": "1000", "token_y_amount_in": "5", "lsp_balance": "3"},
    "bluemove_remove": {"pool_id": "0xbm", "token_x_name": "aaa::a::A", "token_y_name": "bbb::b::B",
                        "token_x_amount_out": "1000", "token_y_amount_out": "5"},
    "suiswap_liquidity": {"is_added": False, "x_amount": "1000", "y_amount": "5", "lsp_amount": "4"},
    "aftermath_deposit": {"pool_id": "0xaf", "types": ["aaa::a::A", "bbb::b::B"], "deposits": ["1000", "5"],
                          "lp_coins_minted": "11"},
    "aftermath_withdraw": {"pool_id": "0xaf", "types": ["aaa::a::A"], "withdrawn": ["2000"],
                           "lp_coins_burned": "3"},
    "navi_deposit": {"amount": "1000", "sender": "0xowner"},
    "navi_withdraw": {"amount": "1000"},
    "navi_borrow": {"amount": "1000"},
    "navi_repay": {"amount": "1000"},
    "scallop_mint": {"deposit_asset": name, "deposit_amount": "1000", "mint_asset": {"name": "ccc::s::S"},
                     "mint_amount": "900"},
    "scallop_redeem": {"burn_asset": {"name": "ccc::s::S"}, "burn_amount": "900", "withdraw_asset": name,
                       "withdraw_amount": "1000"},
    "scallop_collateral_deposit": {"obligation": "0xob", "deposit_asset": name, "deposit_amount": "1000"},
    "scallop_collateral_withdraw": {"obligation": "0xob", "withdraw_asset": name, "withdraw_amount": "1000"},
    "scallop_borrow": {"obligation": "0xob", "asset": name, "amount": "1000", "borrow_fee": "2000000000"},
    "scallop_repay": {"obligation": "0xob", "asset": name, "amount": "1000"},
    "scallop_spool_reward": {"spool_account_id": "0xsp", "rewards_type": name, "rewards": "1000"},
    "scallop_incentive_reward": {"rewards_type": name, "rewards": "1000"},
    "native_stake": {"validator_address": "0xval", "amount": "3000000000"},
    "native_unstake": {"validator_address": "0xval", "principal_amount": "18446744073709551615",
                       "reward_amount": "5"},
    "cetus_convert": {"amount": "1000000000"},
    "cetus_redeem_lock": {"amount": "1000000000", "cetus_amount": "2000000000"},
    "cetus_farm_deposit": {"pool_id": "0xfarm", "clmm_position_id": "0xpos", "liquidity": "1000000000"},
    "cetus_farm_withdraw": {"pool_id": "0xfarm", "clmm_position_id": "0xpos", "share": "1000000000"},
    "cetus_farm_harvest": {"pool_id": "0xfarm", "rewarder_type": name, "amount": "1000"},
    "scallop_spool_stake": {"spool_account_id": "0xsp", "staking_type": name, "stake_amount": "1000000000"},
    "scallop_spool_unstake": {"spool_account_id": "0xsp", "staking_type": name, "unstake_amount": "1000000000"},
    "scallop_vesca_mint": {"ve_sca_key": "0xkey", "locked_sca_amount": "1000000000"},
    "kriya_farm_stake": {"farm_id": "0xkf"},
    "kriya_farm_unstake": {"farm_id": "0xkf"},
    "kriya_farm_claim": {"farm_id": "0xkf"},
    "aftermath_staked": {"staked_position_id": "0xsp1", "staked_type": "aaa::a::A", "staked_amount": "1000000000"},
    "aftermath_withdrew": {"staked_position_id": "0xsp1", "staked_type": "aaa::a::A", "amount": "1000000000"},
    "aftermath_harvest": {"reward_types": ["aaa::a::A", "bbb::b::B"], "reward_amounts": ["1000", "7"]},
}


@pytest.fixture(scope="module")
def inputs(spark):
    rows = []
    for i, h in enumerate(L.HANDLERS):
        rows.append(ev(f"tx_{h.name}", 1, h.topic + ("" if h.exact else "<0xaaa::a::A, 0xbbb::b::B>"
                                                     if h.name == "suiswap_liquidity" else ""),
                       PAYLOADS[h.name]))
    # siblings: two pool deposits in the deposit transaction (the first wins), one withdraw
    rows += [ev("tx_navi_deposit", 0, R.NAVI_POOL_DEPOSIT, {"pool": "aaa::a::A"}),
             ev("tx_navi_deposit", 5, R.NAVI_POOL_DEPOSIT, {"pool": "bbb::b::B"}),
             ev("tx_navi_withdraw", 0, R.NAVI_POOL_WITHDRAW, {"pool": "aaa::a::A"}),
             ev("tx_navi_borrow", 0, R.NAVI_POOL_WITHDRAW, {"pool": "aaa::a::A"}),
             ev("tx_navi_repay", 0, R.NAVI_POOL_DEPOSIT, {"pool": "aaa::a::A"}),
             ev("tx_aftermath_harvest", 0, R.AFTERMATH_UNLOCKED, {"staked_position_id": "0xsp9"}),
             ev("tx_missing_sibling", 1, f"{R.NAVI}::lending::DepositEvent", {"amount": "5"})]
    events = spark.createDataFrame(rows, EVENT_DDL)
    pools = spark.createDataFrame(
        [("p1", POOL, A, 3, B, 6, "CETUS", "lp1"), ("p2", "0xfx", A, 3, B, 6, "FlowX", "0xfx::lp::LP")],
        "id string, pool string, token0 string, token0_decimal int, token1 string, token1_decimal int, "
        "exchange_name string, lp_type string").withColumn("fee", F.lit(0.0))
    tokens = spark.createDataFrame([("t1", A, "A", "A", 3), ("t2", B, "B", "B", None)],
                                   "id string, token_address string, token_symbol string, token_name string, "
                                   "token_decimals int")
    feed = spark.createDataFrame([("f1", A, "A", "A", 3, "SUI", 2.0, T0 - 1000),
                                  ("f2", R.NATIVE_COIN, "SUI", "Sui", 9, "SUI", 1.5, T0)],
                                 "id string, token_address string, token_symbol string, token_name string, "
                                 "token_decimals int, chain string, price double, timestamp bigint")
    base = spark.createDataFrame([(R.NATIVE_COIN, 1)], "token_address string, asset_id int")
    quotes = spark.createDataFrame([(1, T0, 3.0)], "asset_id int, timestamp_ms bigint, price double")
    return events, pools, tokens, feed, base, quotes


@pytest.fixture(scope="module")
def ledgers(inputs):
    out = {}
    for name, df in L.defi_ledgers(*inputs).items():
        out[name] = df.collect()
    return out


def test_every_handler_has_a_row(ledgers):
    seen = {r.tx_hash.removeprefix("tx_") for rows in ledgers.values() for r in rows}
    assert seen == {h.name for h in L.HANDLERS}
    assert not any(r.tx_hash == "tx_missing_sibling" for rows in ledgers.values() for r in rows)


def _row(ledgers, table, handler, **match):
    rows = [r for r in ledgers[table] if r.tx_hash == f"tx_{handler}"
            and all(getattr(r, k) == v for k, v in match.items())]
    assert len(rows) == 1, (handler, rows)
    return rows[0]


def test_clmm_rules(ledgers):
    mint = _row(ledgers, "defi_clmm_lp", "cetus_open")
    assert (mint.action, mint.ticklower, mint.tickupper) == ("Mint", -10, 20)
    assert mint.token_a_quality == 0 and mint.token_a_price == 0
    add = _row(ledgers, "defi_clmm_lp", "cetus_add")
    assert add.ticklower == -67976 and add.token_a_quality == 2.0 and add.token_b_quality == 3.0
    assert add.token_a_price == 2.0 and add.token_b_price == 0.0
    assert add.fee == pytest.approx(3.0) and add.native_price == 3.0
    fee = _row(ledgers, "defi_clmm_lp", "cetus_fee")
    assert (fee.ticklower, fee.tickupper) == (0, 0)
    reward = _row(ledgers, "defi_clmm_lp", "turbos_reward")
    assert reward.token_a_quality == 0 and reward.token_b_quality == pytest.approx(0.001)
    assert reward.protocol == "TurbosFinance" and reward.position == POOL


def test_amm_rules(ledgers):
    k = _row(ledgers, "defi_amm_lp", "kriya_add")
    assert (k.token_a_quality, k.token_b_quality, k.lp_amount) == (1.0, 1.0, 77.0)
    fx = _row(ledgers, "defi_amm_lp", "flowx_add")
    assert fx.position == "0xfx::lp::LP" and fx.pool == "0xfx" and fx.token_b_quality == 5e-9
    ss = _row(ledgers, "defi_amm_lp", "suiswap_liquidity")
    assert ss.action == "Remove" and ss.token_a == A and ss.position == "SuiSwap"
    bm = _row(ledgers, "defi_amm_lp", "bluemove_remove")
    assert bm.lp_amount == 0.0 and bm.token_a_quality == 1.0


def test_cfmm_legs_keep_order(ledgers):
    d = _row(ledgers, "defi_cfmm_lp", "aftermath_deposit")
    assert [x.token for x in d.token_input] == [A, B] and d.token_output == []
    assert d.token_input[0].amount == 1.0 and d.token_input[0].value == 2.0 and d.lp_amount == 11.0
    w = _row(ledgers, "defi_cfmm_lp", "aftermath_withdraw")
    assert w.token_input == [] and w.token_output[0].amount == 2.0 and w.lp_amount == 3.0


def test_lending_rules(ledgers):
    dep = _row(ledgers, "defi_lending", "navi_deposit")
    assert dep.token_input == A and dep.position == A and dep.token_input_quality == 1.0
    assert dep.token_output == "" and dep.token_output_quality == 0
    b = _row(ledgers, "defi_lending", "scallop_borrow")
    assert b.token_input == R.NATIVE_COIN and b.token_input_quality == 2.0 and b.token_input_price == 3.0
    assert b.token_output == A and b.token_output_quality == 1.0
    m = _row(ledgers, "defi_lending", "scallop_mint")
    assert m.token_output == "0xccc::s::S" and m.token_output_quality == 0.9 and m.token_output_price == 0
    inc = _row(ledgers, "defi_lending", "scallop_incentive_reward")
    assert inc.position == "0xowner" and inc.action == "Reward"


def test_stake_rules(ledgers):
    st = _row(ledgers, "defi_stake", "native_stake")
    assert st.token_input_quality == 3.0 and st.token_input_price == 1.5 and st.input_type == "Stake"
    un = _row(ledgers, "defi_stake", "native_unstake")
    assert un.token_output_quality == pytest.approx(18446744073.709551620)
    conv = _row(ledgers, "defi_stake", "cetus_convert")
    assert conv.token_input == R.CETUS_COIN and conv.token_output == R.XCETUS_COIN
    assert conv.token_output_quality == 1.0 and conv.token_output_price == 0
    harvest = [r for r in ledgers["defi_stake"] if r.tx_hash == "tx_aftermath_harvest"]
    assert sorted((r.token_output, r.position) for r in harvest) == [(A, "0xsp9"), (B, "0xsp9")]
    assert len({r.id for r in harvest}) == 2
