"""Serving queries: tokens, holdings, yields and trade pages, answered
for every wallet or token at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import canonical_coin, raw_digits, scale_raw
from chainlake.operators.dims import checked_broadcast, token_dim
from chainlake.operators.prices import FIVE_MIN_MS, latest_prices
from chainlake.registry import CHAIN, NATIVE_DECIMALS

PAGE_MAX = 50


def page_bounds(limit: int | None, offset: int | None) -> tuple[int, int]:
    """Limit defaults to and is capped at 50; a negative offset becomes 0."""
    limit = PAGE_MAX if limit is None or limit <= 0 else min(limit, PAGE_MAX)
    offset = max(offset or 0, 0)
    return limit, offset


def read_table(df: DataFrame, *, equals: dict | None = None, within: dict | None = None,
               contains: dict | None = None, columns: list[str] | None = None,
               order: list[str] | None = None, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of a table: equality, IN and substring filters, a projection,
    a sort (``"column"`` ascending, nulls first, or ``"column desc"``,
    nulls last), then ``offset`` rows skipped and ``limit`` (default 10)
    kept.

    The filters are plain predicates, so they reach the Parquet scan.  The
    sort is made total by appending every projected column of an orderable
    atomic type, so a page holds the same rows on every run.  Spark plans
    sort + offset + limit as a per-partition top-(offset + limit), so a
    page never sorts the whole table."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    for c, v in (contains or {}).items():
        cond = cond & F.col(c).contains(F.lit(v))
    out = df.where(cond).select(*(columns or df.columns))
    atomic = [f.name for f in out.schema.fields
              if f.dataType.typeName() not in ("array", "map", "struct", "binary")]
    keys, named = [], set()
    for spec in order or []:
        name, _, direction = spec.partition(" ")
        named.add(name)
        keys.append(F.col(name).desc_nulls_last() if direction.strip().lower() == "desc"
                    else F.col(name).asc_nulls_first())
    keys += [F.col(c).asc_nulls_first() for c in atomic if c not in named]
    return out.orderBy(*keys).offset(max(offset, 0)).limit(limit)


def canonicalize_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.select("id", "token_address", canonical_coin("token_address").alias("canonical"))


def _balance(c: str) -> F.Column:
    return F.coalesce(raw_digits(c), F.lit("0"))


def scale_amounts(coin_objects: DataFrame, tokens: DataFrame) -> DataFrame:
    """Coin balances in units of their token: decimals from the token table
    (null or unknown: 9; 0 stays 0); empty balances count as 0."""
    dec = checked_broadcast(token_dim(tokens).select("coin", F.col("token_decimals").alias("decimals")))
    c = coin_objects.dropDuplicates(["object_id"]).withColumn("coin", canonical_coin("coin_type"))
    c = c.join(dec, "coin", "left").withColumn(
        "decimals", F.coalesce("decimals", F.lit(NATIVE_DECIMALS)).cast("int"))
    return c.select("object_id", "coin_type", "decimals",
                    scale_raw(_balance("balance"), "decimals").alias("amount"))


def token_holdings(coin_objects: DataFrame, tokens: DataFrame, price_feeds: DataFrame) -> DataFrame:
    """Every coin object of every wallet with its scaled balance, the
    token's latest price of any age and the USD quote.  Unknown tokens
    keep the raw balance and 'N/A' labels; no price gives 0."""
    meta = checked_broadcast(token_dim(tokens).select(
        "coin", F.col("token_symbol").alias("symbol"), F.col("token_name").alias("name"),
        F.col("token_decimals").alias("decimals"), F.lit(True).alias("known")))
    prices = checked_broadcast(latest_prices(price_feeds).where(F.col("chain") == CHAIN)
                               .select(F.col("token_address").alias("coin"), F.col("price").alias("_p")))
    c = coin_objects.dropDuplicates(["object_id"]).withColumn("coin", canonical_coin("coin_type"))
    c = c.join(meta, "coin", "left").join(prices, "coin", "left")
    dec = F.when(F.col("known"), F.coalesce("decimals", F.lit(NATIVE_DECIMALS))).otherwise(F.lit(0))
    amount = scale_raw(_balance("balance"), dec)
    price = F.coalesce("_p", F.lit(0.0))
    return c.select(
        "owner", "object_id", "coin_type",
        F.when(F.col("known"), F.col("symbol")).otherwise(F.lit("N/A")).alias("symbol"),
        F.when(F.col("known"), F.col("name")).otherwise(F.lit("N/A")).alias("name"),
        amount.alias("amount"), price.alias("price"), (amount * price).alias("quote"))


def holdings_by_token(holdings: DataFrame) -> DataFrame:
    """Per-wallet, per-token rollup of coin objects."""
    return holdings.groupBy("owner", "coin_type", "symbol", "name").agg(
        F.sum("amount").alias("amount"), F.max("price").alias("price"), F.sum("quote").alias("quote"),
        F.count(F.lit(1)).alias("n_objects"))


def token_detail(tokens: DataFrame, price_feeds: DataFrame) -> DataFrame:
    """Metadata, latest price and market cap of every token with a price."""
    lp = latest_prices(price_feeds).select(
        "chain", F.col("token_address").alias("coin"), "price", F.col("timestamp").alias("price_timestamp"))
    t = tokens.withColumn("coin", canonical_coin("token_address"))
    return t.join(lp, ["chain", "coin"]).select(
        "id", "token_address", "token_symbol", "token_name", "token_decimals", "price",
        "price_timestamp",
        (F.coalesce("total_supply", F.lit(0.0)) * F.col("price")).alias("market_cap"))


def top_tokens(tokens: DataFrame, price_feeds: DataFrame, as_of_ms: int, limit: int = 50,
               offset: int = 0) -> DataFrame:
    """A page of tokens ranked by market cap at the current five-minute
    tick: feed rows in [e - 5 min, e], e = as_of floored to 5 minutes, the
    latest per token.  market_cap uses raw supply; market_cap_usd scales it
    by the token's decimals."""
    limit, offset = page_bounds(limit, offset)
    e = (as_of_ms // FIVE_MIN_MS) * FIVE_MIN_MS
    feed = price_feeds.where(F.col("price").isNotNull() & (F.col("timestamp") >= e - FIVE_MIN_MS)
                             & (F.col("timestamp") <= e)) \
        .withColumn("coin", canonical_coin("token_address"))
    best = feed.groupBy("chain", "coin").agg(
        F.min_by(F.struct("price", "timestamp"), F.struct(-F.col("timestamp"), F.col("id"))).alias("b"))
    t = token_dim(tokens).join(best, ["chain", "coin"])
    supply = F.coalesce("total_supply", F.lit(0.0))
    ranked = t.select(
        F.col("coin").alias("token_address"), "token_symbol", F.col("b.price").alias("price"),
        (supply * F.col("b.price")).alias("market_cap"),
        (supply / F.pow(F.lit(10.0), F.coalesce("token_decimals", F.lit(NATIVE_DECIMALS)))
         * F.col("b.price")).alias("market_cap_usd"))
    order = [F.col("market_cap").desc_nulls_last(), F.col("token_address").asc()]
    page = ranked.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn("rank", (F.row_number().over(w) + offset).cast("int")) \
        .select("rank", "token_address", "token_symbol", "price", "market_cap", "market_cap_usd")


def top_yields(vaults: DataFrame, as_of_ms: int, chain: str = CHAIN) -> DataFrame:
    """Vaults of one chain synced on the UTC day of as_of, by TVL then APY
    descending with nulls first, then id.  The ranked set is one day of
    one chain's vault syncs, a dimension-sized table."""
    day = F.to_date(F.timestamp_millis(F.lit(as_of_ms)))
    v = vaults.where((F.col("chain") == chain) & (F.to_date("synced_at") == day))
    w = Window.orderBy(F.col("tvl").desc_nulls_first(), F.col("apy").desc_nulls_first(), F.col("id"))
    return v.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "id", "name", "protocol", "apy", "apy_7_day", "tvl", "synced_at")


def wallet_trades(trades: DataFrame, since_ms: int | None = None, limit: int = 50,
                  offset: int = 0, wallets: DataFrame | None = None) -> DataFrame:
    """Each trader's trades at or after ``since`` (no bound by default),
    newest first, one page per trader.  The per-trader limit is applied
    map-side before the shuffle, so the bot that signs a tenth of all
    trades ships at most one page per input partition."""
    limit, offset = page_bounds(limit, offset)
    t = trades
    if since_ms is not None:
        t = t.where(F.col("timestamp") >= F.timestamp_millis(F.lit(since_ms)))
    if wallets is not None:
        t = t.join(wallets.select(F.col("wallet").alias("origin_sender_address")),
                   "origin_sender_address", "left_semi")
    w = Window.partitionBy("origin_sender_address").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("tx_hash"), F.col("log_index"))
    t = t.withColumn("rn", F.row_number().over(w))
    return t.where((F.col("rn") > offset) & (F.col("rn") <= offset + limit)) \
        .withColumn("rank", (F.col("rn") - offset).cast("int")).drop("rn")


def fill_token_supply(tokens: DataFrame, supplies: DataFrame) -> DataFrame:
    """Fill a null or zero total_supply from chain state: ``supplies`` has
    (coin, total_supply) in raw units keyed by canonical coin type."""
    s = supplies.select(F.col("coin"), F.col("total_supply").alias("_chain_supply"))
    t = tokens.withColumn("coin", canonical_coin("token_address")).join(s, "coin", "left")
    filled = F.coalesce(F.nullif(F.col("total_supply"), F.lit(0.0)), F.col("_chain_supply"),
                        F.col("total_supply"))
    return t.withColumn("supply_filled", (F.coalesce(F.col("total_supply"), F.lit(0.0)) == 0)
                        & F.col("_chain_supply").isNotNull()) \
        .withColumn("total_supply", filled).drop("_chain_supply", "coin")


def supply_from_coins(coin_objects: DataFrame) -> DataFrame:
    """Chain-state supply per coin type from a full coin-object snapshot:
    the sum of raw balances, in raw units."""
    c = coin_objects.dropDuplicates(["object_id"]).select(
        canonical_coin("coin_type").alias("coin"), _balance("balance").cast("decimal(38,0)").alias("b"))
    return c.groupBy("coin").agg(F.sum("b").cast("double").alias("total_supply"))


def discover_tokens(pools: DataFrame, coin_objects: DataFrame, tokens: DataFrame) -> DataFrame:
    """Coin types seen in pools and wallets that the token table lacks,
    with default metadata; existing token rows are never touched."""
    seen = pools.select(canonical_coin("token0").alias("token_address")) \
        .unionByName(pools.select(canonical_coin("token1").alias("token_address"))) \
        .unionByName(coin_objects.select(canonical_coin("coin_type").alias("token_address"))) \
        .where(F.col("token_address").isNotNull()).distinct()
    known = tokens.select(canonical_coin("token_address").alias("token_address"))
    return seen.join(known, "token_address", "left_anti").select(
        "token_address", F.lit("").alias("token_name"), F.lit("").alias("token_symbol"),
        F.lit(NATIVE_DECIMALS).alias("token_decimals"), F.lit(CHAIN).alias("chain"))
