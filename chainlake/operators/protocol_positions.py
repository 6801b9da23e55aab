"""Protocol positions valued from state snapshots: locks and dividends,
farm stakes, index-scaled lending balances, receipt coins, stake pools,
obligations and vote-escrow locks.

Each takes the snapshot as DataFrames (raw amounts as digit strings) and
prices tokens from the feed at ``as_of``; each returns rows in the wide
portfolio shape (owner, protocol, type, position, pool, tokens, value,
...), with legs as {amount, value, token} structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import canonical_coin, raw_digits, scale_raw
from chainlake.functions.movetypes import type_args
from chainlake.operators.dims import checked_broadcast, token_decimals
from chainlake.operators.prices import SIX_HOURS_MS, feed_prices, latest_price_at
from chainlake.registry import CETUS_COIN, CHAIN, NATIVE_COIN, SCA_COIN

Q64 = float(2 ** 64)
E36 = 1e36
LEGS = "array<struct<amount:double,value:double,token:string>>"


def _raw(c: str) -> Column:
    return F.coalesce(raw_digits(c), F.lit("0"))


def _priced(df: DataFrame, price_feeds: DataFrame, token_col: str, as_of_ms: int, prefix: str) -> DataFrame:
    """Adds ``{prefix}price``: the token's latest published price in the six
    hours up to ``as_of``, 0 without one, as for every other position.  The
    price table has one row per token."""
    recent = feed_prices(price_feeds).where(F.col("timestamp") >= as_of_ms - SIX_HOURS_MS)
    latest = latest_price_at(recent.select(
        F.lit(CHAIN).alias("chain"), F.col("coin").alias("token_address"), "id", "price", "timestamp"), as_of_ms)
    p = checked_broadcast(latest.select(F.col("token_address").alias("_pc"), F.col("price").alias("_pp")))
    out = df.join(p, F.col(token_col) == F.col("_pc"), "left")
    return out.withColumn(f"{prefix}price", F.coalesce("_pp", F.lit(0.0))).drop("_pc", "_pp")


def _scaled(df: DataFrame, tokens: DataFrame, coin_col: str, raw_col: str, out: str) -> DataFrame:
    dec = checked_broadcast(token_decimals(tokens)).select(F.col("coin").alias(coin_col),
                                                           F.col("decimals").alias("_d"))
    return df.join(dec, coin_col, "left").withColumn(out, scale_raw(_raw(raw_col), F.coalesce("_d", F.lit(9)))) \
        .drop("_d")


def _leg(amount: str, value: str, token: str) -> Column:
    return F.struct(F.col(amount).alias("amount"), F.col(value).alias("value"), F.col(token).alias("token"))


def _usd(assets: Column, rewards: Column | None = None, debts: Column | None = None) -> list[Column]:
    """What a position owns, can claim and owes; its value is the balance."""
    a, w, d = (F.lit(0.0) if c is None else F.coalesce(c, F.lit(0.0)) for c in (assets, rewards, debts))
    return [(a + w - d).alias("value"), a.alias("asset_value"), w.alias("reward_value"), d.alias("debt_value")]


def _lock_coin(locks: DataFrame, default: str) -> Column:
    """The coin a lock is valued as."""
    return canonical_coin("coin_type") if "coin_type" in locks.columns else F.lit(default)


def _seconds(c: str) -> Column:
    return F.timestamp_seconds(F.col(c).try_cast("bigint"))


def positions_dividend_stake(locks: DataFrame, dividends: DataFrame, price_feeds: DataFrame,
                             tokens: DataFrame, as_of_ms: int) -> DataFrame:
    """Locked governance-token stakes: the lock's amount / 1e9 at the
    governance token's price, with dividends summed per coin over all
    periods and valued at current prices."""
    lk = locks.withColumn("amount", scale_raw(_raw("amount"), F.lit(9))).withColumn("_coin", _lock_coin(locks, CETUS_COIN))
    lk = _priced(lk, price_feeds, "_coin", as_of_ms, "c_")
    div = dividends.withColumn("coin", canonical_coin("coin_type")) \
        .groupBy("position", "coin").agg(F.sum(_raw("amount").cast("decimal(38,0)")).cast("string").alias("raw"))
    div = _scaled(div, tokens, "coin", "raw", "amount")
    div = _priced(div, price_feeds, "coin", as_of_ms, "d_").withColumn("value", F.col("amount") * F.col("d_price"))
    rewards = div.groupBy("position").agg(
        F.sort_array(F.collect_list(F.struct(F.col("coin").alias("token"), "amount", "value"))).alias("r"),
        F.sum("value").alias("reward_value"))
    out = lk.join(rewards, "position", "left")
    return out.select(
        "owner", F.lit("CETUS").alias("protocol"), F.lit("Vest").alias("type"), "position",
        F.lit(None).cast("string").alias("pool"),
        F.array(F.struct(F.col("amount").alias("amount"), (F.col("amount") * F.col("c_price")).alias("value"),
                         F.col("_coin").alias("token"))).alias("tokens"),
        *_usd(F.col("amount") * F.col("c_price"), F.col("reward_value")),
        F.transform(F.coalesce("r", F.array().cast("array<struct<token:string,amount:double,value:double>>")),
                    lambda x: F.struct(x["amount"].alias("amount"), x["value"].alias("value"),
                                       x["token"].alias("token"))).alias("rewards"),
        _seconds("unlock_at").alias("end_time"))


def pool_share_legs(staked: DataFrame, pool_state: DataFrame, tokens: DataFrame, price_feeds: DataFrame,
                    as_of_ms: int) -> DataFrame:
    """Reserve legs of a pro-rata share: staked LP amount / LP supply ×
    each reserve coin.  ``staked`` has (row_id, lp_type, lp_raw)."""
    state = pool_state.select(canonical_coin("lp_type").alias("lp_type"), "pool",
                              F.col("lp_supply").try_cast("double").alias("supply"), "reserves")
    j = staked.withColumn("lp_type", canonical_coin("lp_type")).join(checked_broadcast(state), "lp_type")
    j = j.withColumn("share", F.try_divide(_raw("lp_raw").cast("double"), F.col("supply")))
    legs = j.select("row_id", "pool", "share", F.posexplode("reserves").alias("i", "r")) \
        .withColumn("coin", canonical_coin("r.coin_type"))
    dec = checked_broadcast(token_decimals(tokens))
    legs = legs.join(dec, "coin", "left").withColumn(
        "amount", F.col("share") * F.col("r.amount").try_cast("double") / F.pow(10.0, F.coalesce("decimals", F.lit(9))))
    legs = _priced(legs, price_feeds, "coin", as_of_ms, "_").withColumn("value", F.col("amount") * F.col("_price"))
    return legs.groupBy("row_id", "pool").agg(
        F.sort_array(F.collect_list(F.struct("i", "amount", "value", F.col("coin").alias("token")))).alias("_l"),
        F.sum("value").alias("value")).select(
        "row_id", "pool", F.transform("_l", lambda x: F.struct(x["amount"].alias("amount"), x["value"].alias("value"),
                                                             x["token"].alias("token"))).alias("tokens"), "value")


def farm_reward(farms: DataFrame, stakes: DataFrame, as_of_ms: int) -> DataFrame:
    """Accrued reward units per stake by the farm's cumulative-unit rule:
    emitted = max(as_of − last harvest, 0) × reward_amount div interval;
    unit = cumulative + emitted × 2^64 / total_weight;
    reward = weight × (unit − start_unit) / 2^64.  The unit difference is
    taken on exact decimals before converting, to avoid cancellation.  A
    farm without weight emits nothing; an unknown farm rewards nothing."""
    f = farms.select("farm_id", "cumulative_unit", "last_harvest_time", "reward_amount", "reward_interval",
                     "total_weight")
    j = stakes.join(checked_broadcast(f), "farm_id", "left")
    elapsed = F.greatest(F.lit(as_of_ms) - F.col("last_harvest_time").try_cast("bigint"), F.lit(0))
    emitted = F.floor(F.try_divide(elapsed.cast("double") * _raw("reward_amount").cast("double"),
                                   F.col("reward_interval").try_cast("double")))
    diff = (_raw("cumulative_unit").cast("decimal(38,0)") - _raw("start_unit").cast("decimal(38,0)")).cast("double")
    unit_gain = diff + F.coalesce(F.try_divide(emitted * Q64, _raw("total_weight").cast("double")), F.lit(0.0))
    return j.withColumn("reward_units", F.when(F.col("cumulative_unit").isNull(), 0.0).otherwise(
        _raw("stake_weight").cast("double") * unit_gain / Q64))


def _with_legs(stakes: DataFrame, legs: DataFrame) -> DataFrame:
    """Add each stake's share of its pool; a stake of an unknown LP coin is kept and worth 0."""
    return stakes.join(legs, "row_id", "left").withColumns({
        "tokens": F.coalesce("tokens", F.array().cast(LEGS)), "value": F.coalesce("value", F.lit(0.0))})


def positions_amm_farm(stakes: DataFrame, farms: DataFrame, pool_state: DataFrame, tokens: DataFrame,
                       price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Farmed LP positions: the pool share of the staked LP amount and the
    accrued native reward, type Vest ending at the lock time."""
    s = stakes.withColumn("row_id", F.col("position"))
    legs = pool_share_legs(s.select("row_id", "lp_type", F.col("amount").alias("lp_raw")), pool_state, tokens,
                           price_feeds, as_of_ms)
    r = farm_reward(farms, s, as_of_ms).withColumn("reward", F.col("reward_units") / 1e9) \
        .withColumn("_coin", F.lit(NATIVE_COIN))
    r = _priced(r, price_feeds, "_coin", as_of_ms, "n_")
    out = _with_legs(r, legs)
    return out.select("owner", F.lit("Kriya").alias("protocol"), F.lit("Vest").alias("type"), "position", "pool",
                      "tokens",
                      *_usd(F.col("value"), F.col("reward") * F.col("n_price")),
                      F.array(F.struct(F.col("reward").alias("amount"),
                                       (F.col("reward") * F.col("n_price")).alias("value"),
                                       F.lit(NATIVE_COIN).alias("token"))).alias("rewards"),
                      F.timestamp_millis(F.nullif(F.col("lock_until").try_cast("bigint"), F.lit(0))).alias("end_time"))


def positions_cfmm_farm(stakes: DataFrame, pool_state: DataFrame, rewards: DataFrame, tokens: DataFrame,
                        price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Staked multi-asset LP: pool share of the staked amount, claimable
    (owed) and earned rewards per coin, ending at lock start + duration,
    tagged Staking."""
    s = stakes.withColumn("row_id", F.col("position"))
    legs = pool_share_legs(s.select("row_id", "lp_type", F.col("amount").alias("lp_raw")), pool_state, tokens,
                           price_feeds, as_of_ms)
    rw = rewards.withColumn("coin", canonical_coin("coin_type"))
    rw = _scaled(_scaled(rw, tokens, "coin", "owed", "owed_amount"), tokens, "coin", "earned", "earned_amount")
    rw = _priced(rw, price_feeds, "coin", as_of_ms, "r_")
    rw = rw.withColumn("owed_usd", F.col("owed_amount") * F.col("r_price")) \
        .withColumn("earned_usd", F.col("earned_amount") * F.col("r_price"))
    rg = rw.groupBy("position").agg(
        F.sort_array(F.collect_list(_leg("owed_amount", "owed_usd", "coin"))).alias("rewards"),
        F.sort_array(F.collect_list(_leg("earned_amount", "earned_usd", "coin"))).alias("earned"),
        F.sum("owed_usd").alias("reward_value"))
    out = _with_legs(s, legs).join(rg, "position", "left")
    end = F.timestamp_millis(F.col("lock_start").try_cast("bigint") + F.col("lock_duration").try_cast("bigint"))
    return out.select("owner", F.lit("AftermathFinance").alias("protocol"), F.lit("Farm").alias("type"), "position",
                      "pool", "tokens", *_usd(F.col("value"), F.col("reward_value")),
                      "rewards", "earned", end.alias("end_time"), F.lit("Staking").alias("tag"))


def lending_balances_from_ledger(ledger: DataFrame) -> DataFrame:
    """Principal balances per wallet, coin and side rebuilt from a lending
    ledger: supplied = deposits − withdrawals, borrowed = borrows −
    repayments.  Returns (owner, coin_type, side, scaled_balance) with the
    balance as digits of nine decimals, the shape of a balance snapshot."""
    flows = ledger.select("owner", F.explode(F.array(
        F.struct(F.col("token_input").alias("coin"), F.lit("supply").alias("side"),
                 F.when(F.col("action") == "Add", F.col("token_input_quality")).alias("q")),
        F.struct(F.col("token_output").alias("coin"), F.lit("supply").alias("side"),
                 F.when(F.col("action") == "Remove", -F.col("token_output_quality")).alias("q")),
        F.struct(F.col("token_output").alias("coin"), F.lit("borrow").alias("side"),
                 F.when(F.col("action") == "Borrow", F.col("token_output_quality")).alias("q")),
        F.struct(F.col("token_input").alias("coin"), F.lit("borrow").alias("side"),
                 F.when(F.col("action") == "Repay", -F.col("token_input_quality")).alias("q")))).alias("f")) \
        .where(F.col("f.q").isNotNull() & (F.col("f.coin") != "")) \
        .select("owner", canonical_coin("f.coin").alias("coin"), "f.side", "f.q")
    net = flows.groupBy("owner", "coin", "side").agg(F.sum("q").alias("units"))
    net = net.withColumn("raw", F.round(F.col("units") * 1e9).cast("decimal(38,0)"))
    return net.where(F.col("raw") > 0).select("owner", F.col("coin").alias("coin_type"), "side",
                                              F.col("raw").cast("string").alias("scaled_balance"))


def positions_indexed_lending(balances: DataFrame, reserves: DataFrame | None, tokens: DataFrame,
                              price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Index-scaled lending.  The protocol keeps every balance at nine
    decimals, whatever the coin's own, and its indices at 27, so the amount
    in units is balance × index / 1e36 (in doubles; u128 products overflow
    decimals).  Without ``reserves`` every index is one; a coin without a
    reserve is worth nothing; every balance is kept, also one of 0.  A wallet with any borrow lists its borrows,
    each with all its supplies as collateral input (their value, the same on
    every row, is ``shared_collateral``); otherwise it lists its supplies.
    Health is the protocol feed's placeholder 10."""
    b = balances.groupBy("owner", canonical_coin("coin_type").alias("coin"), "side") \
        .agg(F.sum(_raw("scaled_balance").cast("decimal(38,0)")).cast("double").alias("balance"))
    if reserves is None:
        index = F.lit(1e27)
    else:
        r = reserves.select(canonical_coin("coin_type").alias("coin"), "supply_index", "borrow_index") \
            .dropDuplicates(["coin"])
        b = b.join(checked_broadcast(r), "coin", "left")
        index = F.when(F.col("side") == "borrow", F.col("borrow_index")).otherwise(F.col("supply_index")) \
            .try_cast("double")
    b = b.withColumn("amount", F.coalesce(F.col("balance") * index / E36, F.lit(0.0)))
    b = _priced(b, price_feeds, "coin", as_of_ms, "_").withColumn("value", F.col("amount") * F.col("_price"))
    supply = F.col("side") == "supply"
    # A borrow of nothing does not hide the supplies, but without any it is all that the wallet has.
    b = b.withColumn("alone", F.count_if(supply).over(Window.partitionBy("owner")) == 0)
    per_owner = b.groupBy("owner").agg(
        F.max((~supply & ((F.col("amount") > 0) | F.col("alone"))).cast("int")).alias("has_borrow"),
        F.sum(F.when(supply, F.col("value"))).alias("collateral"),
        F.sort_array(F.collect_list(F.when(supply, _leg("amount", "value", "coin")))).alias("supplies"))
    j = b.join(per_owner, "owner").withColumn("borrows", F.col("has_borrow") == 1) \
        .where(F.col("borrows") == (F.col("side") == "borrow"))
    borrows = F.col("borrows")
    return j.select(
        "owner", F.when(borrows, "Borrow").otherwise("Lending").alias("type"), F.col("coin").alias("position"),
        F.when(borrows, F.col("supplies")).otherwise(F.array().cast(LEGS)).alias("input"),
        F.array(_leg("amount", "value", "coin")).alias("tokens"),
        *_usd(F.when(~borrows, F.col("value")), None, F.when(borrows, F.col("value"))),
        F.when(borrows, F.coalesce("collateral", F.lit(0.0))).alias("shared_collateral"),
        F.lit("Navi").alias("protocol"), F.lit(10.0).alias("health"))


def positions_receipt_lending(coin_balances: DataFrame, markets: DataFrame, basis: DataFrame,
                              tokens: DataFrame, price_feeds: DataFrame, as_of_ms: int,
                              receipt_marker: str) -> DataFrame:
    """Receipt-coin lending: positive ``MarketCoin<T>`` balances × the
    market's conversion rate (default 1) in units of T; yield = value −
    cost basis (``basis``: owner, coin, cost)."""
    c = coin_balances.where(F.col("coin_type").contains(receipt_marker))
    c = c.withColumn("coin", canonical_coin(F.get(type_args("coin_type"), 0)))
    c = c.groupBy("owner", "coin").agg(F.sum(_raw("balance").cast("decimal(38,0)")).alias("bal")) \
        .where(F.col("bal") > 0)
    m = markets.select(canonical_coin("coin_type").alias("coin"), F.col("conversion_rate").cast("double").alias("rate"))
    c = c.join(checked_broadcast(m), "coin", "left") \
        .withColumn("raw_amount", F.col("bal").cast("double") * F.coalesce("rate", F.lit(1.0)))
    dec = checked_broadcast(token_decimals(tokens))
    c = c.join(dec, "coin", "left").withColumn("amount", F.col("raw_amount") / F.pow(10.0, F.coalesce("decimals", F.lit(9))))
    c = _priced(c, price_feeds, "coin", as_of_ms, "_").withColumn("value", F.col("amount") * F.col("_price"))
    c = c.join(basis.select("owner", "coin", "cost"), ["owner", "coin"], "left")
    return c.select("owner", F.lit("Scallop").alias("protocol"), F.lit("Lending").alias("type"),
                    F.col("coin").alias("position"), F.array(_leg("amount", "value", "coin")).alias("tokens"), *_usd(F.col("value")),
                    (F.col("value") - F.coalesce("cost", F.lit(0.0))).alias("yield"))


def positions_spool(spools: DataFrame, tokens: DataFrame, price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Stake pools with a positive supplied amount: staked coins and the
    claimable reward."""
    s = spools.where(_raw("supplied").cast("decimal(38,0)") > 0) \
        .withColumn("coin", canonical_coin("coin_type")).withColumn("rcoin", canonical_coin("reward_coin_type"))
    s = _scaled(s, tokens, "coin", "staked", "amount")
    dec = checked_broadcast(token_decimals(tokens)).select(F.col("coin").alias("rcoin"), F.col("decimals").alias("_rd"))
    s = s.join(dec, "rcoin", "left").withColumn("reward", scale_raw(_raw("claimable"), F.coalesce("_rd", F.lit(9))))
    s = _priced(_priced(s, price_feeds, "coin", as_of_ms, "s_"), price_feeds, "rcoin", as_of_ms, "r_")
    return s.select("owner", F.lit("Scallop").alias("protocol"), F.lit("Staking").alias("type"),
                    F.col("coin").alias("position"),
                    F.array(F.struct(F.col("amount").alias("amount"), (F.col("amount") * F.col("s_price")).alias("value"),
                                     F.col("coin").alias("token"))).alias("tokens"),
                    *_usd(F.col("amount") * F.col("s_price"), F.col("reward") * F.col("r_price")),
                    F.array(F.struct(F.col("reward").alias("amount"), (F.col("reward") * F.col("r_price")).alias("value"),
                                     F.col("rcoin").alias("token"))).alias("rewards"))


def positions_obligation(obligations: DataFrame, tokens: DataFrame, price_feeds: DataFrame,
                         as_of_ms: int) -> DataFrame:
    """Collateral-debt obligations: positive collaterals as input, positive
    debts as the position, the risk level as health.  One without either
    stays, worth nothing."""
    o = obligations.withColumn("coin", canonical_coin("coin_type"))
    o = _scaled(o, tokens, "coin", "amount", "units")
    o = _priced(o, price_feeds, "coin", as_of_ms, "_").withColumn("value", F.col("units") * F.col("_price"))
    leg = F.struct(F.col("units").alias("amount"), F.col("value").alias("value"), F.col("coin").alias("token"))
    collateral, debt = ((F.col("side") == side) & (F.col("units") > 0) for side in ("collateral", "debt"))
    g = o.groupBy("owner", "obligation").agg(
        F.sort_array(F.collect_list(F.when(collateral, leg))).alias("input"),
        F.sort_array(F.collect_list(F.when(debt, leg))).alias("tokens"),
        F.sum(F.when(collateral, F.col("value"))).alias("owned"), F.sum(F.when(debt, F.col("value"))).alias("owed"),
        F.max("risk_level").alias("health"))
    return g.select("owner", F.lit("Scallop").alias("protocol"), F.lit("Borrow").alias("type"),
                    F.col("obligation").alias("position"), "input", "tokens", *_usd(F.col("owned"), None, F.col("owed")), "health")


def positions_vote_escrow(locks: DataFrame, price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Vote-escrow locks: locked amount / 1e9 of the lending protocol's
    token at its price, ending at the unlock time (epoch seconds)."""
    lk = locks.withColumn("amount", scale_raw(_raw("amount"), F.lit(9))).withColumn("_coin", _lock_coin(locks, SCA_COIN))
    lk = _priced(lk, price_feeds, "_coin", as_of_ms, "s_")
    return lk.select("owner", F.lit("Scallop").alias("protocol"), F.lit("Vest").alias("type"), "position",
                     F.array(F.struct(F.col("amount").alias("amount"),
                                      (F.col("amount") * F.col("s_price")).alias("value"),
                                      F.col("_coin").alias("token"))).alias("tokens"),
                     *_usd(F.col("amount") * F.col("s_price")), _seconds("unlock_at").alias("end_time"))
