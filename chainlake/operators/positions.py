"""Position valuation for every wallet at once, from snapshot tables and
ledgers.  Prices come from the feed at ``as_of`` (backward as-of, 6 h)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions import canonical_coin, raw_digits, scale_raw
from chainlake.operators.dims import checked_broadcast, first_per_key, token_decimals
from chainlake.operators.prices import price_asof
from chainlake.registry import NATIVE_COIN

Q64 = float(2 ** 64)
LEG = "struct<amount:double,value:double,token:string>"


def _whole(x: Column) -> Column:
    """Floor of a double that may exceed a long; from 2^53 on doubles are whole."""
    return F.when(F.abs(x) < float(1 << 53), F.floor(x).cast("double")).otherwise(x)


def _at(df: DataFrame, as_of_ms: int) -> DataFrame:
    return df.withColumn("_as_of", F.lit(as_of_ms).cast("bigint"))


def _pow10(d: Column) -> Column:
    return F.pow(F.lit(10.0), d)


def clmm_pool_state(pools: DataFrame) -> DataFrame:
    """Pool snapshot fields a concentrated-liquidity valuation needs."""
    return pools.select(F.col("pool"), canonical_coin("token0").alias("token0"),
                        F.col("token0_decimal").alias("da"), canonical_coin("token1").alias("token1"),
                        F.col("token1_decimal").alias("db"),
                        F.col("sqrt_price").try_cast("double").alias("sqrt_price"),
                        F.col("tick").alias("pool_tick")).dropDuplicates(["pool"])


def positions_clmm(positions: DataFrame, pools: DataFrame, price_feeds: DataFrame,
                   as_of_ms: int) -> DataFrame:
    """Underlying amounts, price range, in-range flag, owed fees and value
    of every concentrated-liquidity position, by the published
    concentrated-liquidity equations (token amounts of liquidity L between
    sqrt prices lo and hi at current sqrt price s)."""
    ps = checked_broadcast(clmm_pool_state(pools))
    p = positions.dropDuplicates(["position"]).join(ps, "pool")
    L = F.col("liquidity").try_cast("double")
    q = F.col("sqrt_price") / Q64
    lo = F.pow(F.lit(1.0001), F.col("tick_lower") / 2)
    hi = F.pow(F.lit(1.0001), F.col("tick_upper") / 2)
    p = p.withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_q", q)
    s = F.least(F.greatest(F.col("_q"), F.col("_lo")), F.col("_hi"))
    p = p.withColumn("_s", s)
    raw_a = _whole(L * (F.lit(1.0) / F.col("_s") - F.lit(1.0) / F.col("_hi")))
    raw_b = _whole(L * (F.col("_s") - F.col("_lo")))
    shift = _pow10(F.col("da") - F.col("db"))
    p = p.withColumn("amount_a", raw_a / _pow10(F.col("da"))) \
        .withColumn("amount_b", raw_b / _pow10(F.col("db"))) \
        .withColumn("lower_price", F.pow(F.lit(1.0001), F.col("tick_lower")) * shift) \
        .withColumn("upper_price", F.pow(F.lit(1.0001), F.col("tick_upper")) * shift) \
        .withColumn("current_price", F.col("_q") * F.col("_q") * shift) \
        .withColumn("in_range", (F.col("tick_lower") <= F.col("pool_tick"))
                    & (F.col("pool_tick") <= F.col("tick_upper"))) \
        .withColumn("fee_a", scale_raw(F.coalesce(raw_digits("fee_owed_a"), F.lit("0")), "da")) \
        .withColumn("fee_b", scale_raw(F.coalesce(raw_digits("fee_owed_b"), F.lit("0")), "db"))
    p = _at(p, as_of_ms)
    p = price_asof(p, price_feeds, token_col="token0", time_col="_as_of", prefix="a_")
    p = price_asof(p, price_feeds, token_col="token1", time_col="_as_of", prefix="b_")
    return p.select(
        "owner", "position", "pool", "amount_a", "amount_b", "lower_price", "upper_price",
        "current_price", "in_range", "fee_a", "fee_b",
        (F.col("amount_a") * F.col("a_price") + F.col("amount_b") * F.col("b_price")).alias("value"),
        F.when(F.col("is_staked"), F.lit("Farming")).otherwise(F.lit("")).alias("tag"),
        "token0", "token1", F.col("a_price").alias("price_a"), F.col("b_price").alias("price_b"))


def positions_native_stake(stakes: DataFrame, price_feeds: DataFrame, as_of_ms: int) -> DataFrame:
    """Per wallet and validator: total principal and estimated reward
    (null counts 0), summed exactly as integers, at the native price."""
    g = stakes.groupBy("owner", "validator").agg(
        F.sum(raw_digits("principal").cast("decimal(38,0)")).alias("_p"),
        F.sum(F.coalesce(raw_digits("estimated_reward"), F.lit("0")).cast("decimal(38,0)")).alias("_r"))
    g = g.withColumn("principal", scale_raw(F.col("_p").cast("string"), F.lit(9))) \
        .withColumn("reward", scale_raw(F.col("_r").cast("string"), F.lit(9))) \
        .withColumn("_coin", F.lit(NATIVE_COIN))
    g = price_asof(_at(g, as_of_ms), price_feeds, token_col="_coin", time_col="_as_of", prefix="n_")
    return g.select("owner", "validator", "principal", "reward", F.col("n_price").alias("price"),
                    ((F.col("principal") + F.col("reward")) * F.col("n_price")).alias("value"),
                    F.lit("Stake").alias("type"), F.lit(False).alias("claimable"))


def lp_holdings_legs(lp_holdings: DataFrame, pools: DataFrame, exchange: str | None) -> DataFrame:
    """Pro-rata pool positions: a wallet's LP coins summed per LP type;
    share = held / LP supply; each reserve coin × share, valued at the
    feed.  Works for two-asset and multi-asset pools alike."""
    state = pools.where(F.lit(exchange is None) | (F.col("exchange_name") == exchange)).select(
        "pool", "exchange_name", canonical_coin("lp_type").alias("lp"), F.col("lp_supply").try_cast("double").alias("supply"),
        "reserves")
    held = lp_holdings.select("owner", canonical_coin("coin_type").alias("lp"),
                              F.coalesce(raw_digits("balance"), F.lit("0")).cast("decimal(38,0)").alias("b"))
    held = held.groupBy("owner", "lp").agg(F.sum("b").cast("double").alias("lp_balance")) \
        .where(F.col("lp_balance") > 0)
    j = held.join(checked_broadcast(state), "lp")
    j = j.withColumn("share", F.try_divide(F.col("lp_balance"), F.col("supply")))
    legs = j.select("owner", "pool", "exchange_name", "lp", "lp_balance", "share",
                    F.posexplode("reserves").alias("i", "r"))
    legs = legs.withColumn("coin", canonical_coin("r.coin_type")) \
        .withColumn("raw_amount", F.col("share") * F.col("r.amount").try_cast("double"))
    return legs


def value_lp_positions(lp_holdings: DataFrame, pools: DataFrame, tokens: DataFrame,
                       price_feeds: DataFrame, as_of_ms: int, exchange: str | None = None,
                       type_label: str = "AMM") -> DataFrame:
    """LP positions of one exchange, or of all, with every reserve leg
    scaled and valued, one row per wallet and LP type."""
    legs = lp_holdings_legs(lp_holdings, pools, exchange)
    dec = checked_broadcast(token_decimals(tokens))
    legs = legs.join(dec, "coin", "left") \
        .withColumn("amount", F.col("raw_amount") / _pow10(F.coalesce("decimals", F.lit(9))))
    legs = price_asof(_at(legs, as_of_ms), price_feeds, token_col="coin", time_col="_as_of", prefix="_")
    legs = legs.withColumn("value", F.col("amount") * F.col("_price"))
    leg = F.struct(F.col("i"), F.col("amount"), F.col("value"), F.col("coin").alias("token"))
    g = legs.groupBy("owner", "pool", "exchange_name", "lp").agg(
        F.first("lp_balance").alias("lp_balance"), F.first("share").alias("share"),
        F.sort_array(F.collect_list(leg)).alias("_legs"), F.sum("value").alias("value"))
    return g.select("owner", F.col("exchange_name").alias("protocol"), F.lit(type_label).alias("type"),
                    F.col("lp").alias("position"), "pool", "lp_balance", "share",
                    F.transform("_legs", lambda s: F.struct(s["amount"].alias("amount"),
                                                            s["value"].alias("value"),
                                                            s["token"].alias("token"))).alias("tokens"),
                    "value")


def position_cost_basis(clmm_ledger: DataFrame) -> DataFrame:
    """Net amount and value provided per owner, position and token: adds
    count positive, removals negative, both legs of each row."""
    r = clmm_ledger.where(F.col("action").isin("Add", "Remove"))
    sign = F.when(F.col("action") == "Add", 1.0).otherwise(-1.0)
    legs = F.array(
        F.struct(F.col("token_a").alias("token"), F.col("token_a_quality").alias("q"),
                 F.col("token_a_price").alias("p")),
        F.struct(F.col("token_b").alias("token"), F.col("token_b_quality").alias("q"),
                 F.col("token_b_price").alias("p")))
    x = r.select("owner", "position", sign.alias("s"), F.explode(legs).alias("l"))
    return x.groupBy("owner", "position", F.col("l.token").alias("token")).agg(
        F.sum(F.col("s") * F.col("l.q")).alias("net_amount"),
        F.sum(F.col("s") * F.col("l.q") * F.col("l.p")).alias("net_value"))


def provided_legs(ledger: DataFrame, position: str = "position") -> DataFrame:
    """``owner, protocol, position, token, amount, value`` of what adds and
    removals of any ledger moved, removals negative.

    A ledger of pairs moves both tokens.  The others move the input of an add
    and the output of a removal, so coins that stand for the position itself
    do not count.  Legs without a token are left out."""
    rows = ledger.where(F.col("action").isin("Add", "Remove"))
    adds = F.col("action") == "Add"

    def leg(prefix: str) -> Column:
        amount = F.col(f"{prefix}_quality")
        return F.struct(amount.alias("amount"), (amount * F.col(f"{prefix}_price")).alias("value"),
                        F.col(prefix).alias("token"))

    if "token_a" in ledger.columns:
        legs = F.array(leg("token_a"), leg("token_b"))
    elif ledger.schema["token_input"].dataType.typeName() == "array":
        legs = F.when(adds, F.col("token_input")).otherwise(F.col("token_output"))
    else:
        legs = F.array(F.when(adds, leg("token_input")).otherwise(leg("token_output")))
    sign = F.when(adds, 1.0).otherwise(-1.0)
    return (rows.select("owner", "protocol", F.col(position).alias("position"), sign.alias("sign"), F.explode(legs).alias("leg"))
            .where("leg.token <> ''")
            .select("owner", "protocol", "position", canonical_coin("leg.token").alias("token"),
                    (F.col("sign") * F.col("leg.amount")).alias("amount"), (F.col("sign") * F.col("leg.value")).alias("value")))


def protocol_cost_basis(legs: DataFrame) -> DataFrame:
    """Net amount and value put into every position, from ``provided_legs`` of all ledgers."""
    return legs.groupBy("owner", "protocol", "position", "token").agg(
        F.sum("amount").alias("net_amount"), F.sum("value").alias("net_value"), F.count(F.lit(1)).alias("n_legs"))


def position_income(clmm_ledger: DataFrame, gas_by_tx: DataFrame) -> DataFrame:
    """Fees collected per position (units and USD) and native gas spent,
    each transaction's gas counted once however many rows it has.
    ``gas_by_tx`` is (tx_hash, gas_raw)."""
    fee = F.col("action") == "Fee"
    fees = clmm_ledger.groupBy("position").agg(
        F.sum(F.when(fee, F.col("token_a_quality")).otherwise(0.0)).alias("fee_a"),
        F.sum(F.when(fee, F.col("token_b_quality")).otherwise(0.0)).alias("fee_b"),
        F.sum(F.when(fee, F.col("token_a_quality") * F.col("token_a_price")
                     + F.col("token_b_quality") * F.col("token_b_price")).otherwise(0.0)).alias("fee_usd"))
    txs = clmm_ledger.select("position", "tx_hash").distinct().join(gas_by_tx, "tx_hash", "left")
    gas = txs.groupBy("position").agg(
        (F.coalesce(F.sum("gas_raw"), F.lit(0).cast("decimal(38,0)")).cast("double") / 1e9).alias("gas_native"))
    return fees.join(gas, "position", "left").select(
        "position", "fee_a", "fee_b", "fee_usd", F.coalesce("gas_native", F.lit(0.0)).alias("gas_native"))


def position_pnl(valued: DataFrame, basis: DataFrame, income: DataFrame) -> DataFrame:
    """Per position: current value plus fees earned, against the value
    provided (cost basis) and against simply holding the provided tokens
    at today's prices."""
    cur_price = valued.select("position", F.col("token0").alias("token"), F.col("price_a").alias("cp")) \
        .unionByName(valued.select("position", F.col("token1").alias("token"), F.col("price_b").alias("cp")))
    b = basis.join(cur_price, ["position", "token"], "left").groupBy("position").agg(
        F.sum("net_value").alias("value_provided"),
        F.sum(F.col("net_amount") * F.coalesce("cp", F.lit(0.0))).alias("hold_value"))
    v = valued.select("owner", "position", "pool", "value", "fee_a", "fee_b", "price_a", "price_b")
    j = v.join(b, "position", "left").join(income.select("position", "fee_usd", "gas_native"),
                                           "position", "left")
    owed_fee_usd = F.col("fee_a") * F.col("price_a") + F.col("fee_b") * F.col("price_b")
    earned = owed_fee_usd + F.coalesce("fee_usd", F.lit(0.0))
    return j.select(
        "owner", "position", "pool", F.col("value").alias("current_value"),
        earned.alias("fees_usd"), F.coalesce("value_provided", F.lit(0.0)).alias("value_provided"),
        F.coalesce("hold_value", F.lit(0.0)).alias("hold_value"),
        (F.col("value") + earned - F.coalesce("value_provided", F.lit(0.0))).alias("pnl_vs_provided"),
        (F.col("value") + earned - F.coalesce("hold_value", F.lit(0.0))).alias("pnl_vs_hold"),
        F.coalesce("gas_native", F.lit(0.0)).alias("gas_native"))


def wallet_net_worth(holdings: DataFrame, clmm_values: DataFrame) -> DataFrame:
    """Per wallet: coin holdings plus concentrated-liquidity positions in
    USD, with object and position counts.  One aggregate over the union."""
    h = holdings.select("owner", F.col("quote").alias("h"), F.lit(None).cast("double").alias("p"),
                        F.lit(1).alias("o"), F.lit(0).alias("n"))
    p = clmm_values.select("owner", F.lit(None).cast("double").alias("h"), F.col("value").alias("p"),
                           F.lit(0).alias("o"), F.lit(1).alias("n"))
    g = h.unionByName(p).groupBy("owner").agg(
        F.coalesce(F.sum("h"), F.lit(0.0)).alias("holdings_usd"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("positions_usd"),
        F.sum("o").cast("bigint").alias("n_objects"), F.sum("n").cast("bigint").alias("n_positions"))
    return g.select("owner", "holdings_usd", "positions_usd",
                    (F.col("holdings_usd") + F.col("positions_usd")).alias("total_usd"),
                    "n_objects", "n_positions")


def portfolio(parts: list[DataFrame], protocol: str | None = None) -> DataFrame:
    """All position kinds in one wide tagged table (``unionByName`` with
    missing fields null), optionally for one protocol."""
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if protocol is not None:
        out = out.where(F.col("protocol") == protocol)
    return out


def balance_sheet(positions: DataFrame) -> DataFrame:
    """Assets, claimable rewards and debts per wallet and protocol over
    portfolio rows.  A row that doesn't split its value is all assets;
    collateral that several borrows share counts once."""
    zero = F.lit(0.0)
    g = positions.groupBy("owner", "protocol").agg(
        (F.sum(F.coalesce("asset_value", "value", zero)) + F.coalesce(F.max("shared_collateral"), zero)).alias("assets"),
        F.coalesce(F.sum("reward_value"), zero).alias("rewards"), F.coalesce(F.sum("debt_value"), zero).alias("debts"))
    return g.withColumn("net", F.col("assets") + F.col("rewards") - F.col("debts"))


def clmm_as_portfolio(valued: DataFrame, pools: DataFrame) -> DataFrame:
    legs = F.array(
        F.struct(F.col("amount_a").alias("amount"), (F.col("amount_a") * F.col("price_a")).alias("value"),
                 F.col("token0").alias("token")),
        F.struct(F.col("amount_b").alias("amount"), (F.col("amount_b") * F.col("price_b")).alias("value"),
                 F.col("token1").alias("token")))
    fees = F.col("fee_a") * F.col("price_a") + F.col("fee_b") * F.col("price_b")
    exchange = checked_broadcast(first_per_key(pools.select("pool", "exchange_name", "id"), ["pool"], ["id"]).drop("id"))
    return valued.join(exchange, "pool").select(
                         "owner", F.col("exchange_name").alias("protocol"), F.lit("CLMM").alias("type"),
                         "position", "pool", legs.alias("tokens"), (F.col("value") + fees).alias("value"),
                         F.col("value").alias("asset_value"), fees.alias("reward_value"), "tag",
                         F.lit(True).alias("claimable"), "in_range", "lower_price", "upper_price",
                         "current_price", "fee_a", "fee_b")


def stake_as_portfolio(stakes: DataFrame) -> DataFrame:
    legs = F.array(F.struct((F.col("principal") + F.col("reward")).alias("amount"),
                            F.col("value").alias("value"), F.lit(NATIVE_COIN).alias("token")))
    return stakes.select("owner", F.lit("Native Staking").alias("protocol"), F.col("type"),
                         F.col("validator").alias("position"), F.lit(None).cast("string").alias("pool"),
                         legs.alias("tokens"), "value", F.lit("").alias("tag"), "claimable",
                         F.col("principal"), F.col("reward"))
