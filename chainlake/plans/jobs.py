"""Batch jobs over a lake root.

Every function takes ``(spark, root)``: ``root`` is the folder holding
the lake's Parquet tables.  Jobs that write (archives, exports, topic
records) write under a fresh folder of the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import registry as R
from chainlake.functions import as_long, canonical_coin, gas_total, positive_long, raw_digits, scale_raw
from chainlake.operators import audit, chain, events as ev, holders, ledgers as L, positions as pos
from chainlake.operators import markets as mk, prices as pr, profit, quotes as qu, serving as sv, topics, trades as tr
from chainlake.operators.dims import checked_broadcast
from chainlake.session import work_path
from chainlake.sources import Lake
from chainlake.sources import lake_io

# Fixed instants the jobs are evaluated at (UTC epoch milliseconds).


def _ms(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


POSITIONS_AS_OF = _ms("2024-05-31T00:00:00")
TOP_TOKENS_AS_OF = _ms("2024-05-20T12:02:30")
TOP_YIELDS_AS_OF = _ms("2024-05-20T15:00:00")
WALLET_TRADES_SINCE = _ms("2024-05-15T00:00:00")
STAKE_REQUEST = f"{R.SYSTEM}::validator::StakingRequestEvent"


def _quotes(lake: Lake) -> DataFrame:
    return qu.load_quotes(lake.quote_responses)


# ---------------------------------------------------------------- chain

def validate_records(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return chain.validate_records(lake.checkpoints, lake.transactions)


def archive_chain(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Validate, archive accepted transactions and checkpoints as gzip
    JSON by UTC day, and quarantine rejects with their reason."""
    lake = Lake(spark, root)
    acc = chain.accepted_transactions(lake.checkpoints, lake.transactions)
    tx_cols = [c for c in lake.transactions.columns if c != "datekey"]
    lake_io.write_archive(acc.select(*tx_cols, F.col("day").alias("datekey")), f"{out}/transactions")
    cps = chain.valid_checkpoints(lake.checkpoints)
    cp_cols = [c for c in lake.checkpoints.columns if c != "datekey"]
    cps = cps.select(*cp_cols, F.coalesce(F.expr("try_to_date(datekey, 'yyyy-MM-dd')"),
                                          F.to_date(F.timestamp_millis(as_long("timestampMs")))).alias("datekey"))
    lake_io.write_archive(cps, f"{out}/checkpoints")
    chain.quarantined_records(lake.checkpoints, lake.transactions).write.mode("overwrite") \
        .option("compression", "gzip").json(f"{out}/quarantine")
    return {"transactions": f"{out}/transactions", "checkpoints": f"{out}/checkpoints",
            "quarantine": f"{out}/quarantine"}


def chain_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "archive")
    paths = archive_chain(spark, root, out)
    return chain.archive_summary(lake_io.read_transactions_archive(spark, paths["transactions"]))


def compact_archive(spark: SparkSession, root: str, start: str = "2024-05-03",
                    end: str = "2024-05-05") -> DataFrame:
    out = work_path(spark, "compact")
    paths = archive_chain(spark, root, out)

    return lake_io.compact_archive(spark, paths["transactions"], f"{out}/parquet", start, end, summary_with_gas)


def summary_with_gas(archived: DataFrame) -> DataFrame:
    """Archived transactions as the compacted copy holds them."""
    return chain.archive_summary(archived, (gas_total("effects.gasUsed").alias("gas_total"),))


def sender_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many senders of each first day come back on later days."""
    lake = Lake(spark, root)
    accepted = chain.accepted_transactions(lake.checkpoints, lake.transactions)
    return holders.sender_retention(accepted.select(F.col("transaction.data").alias("data"), "day"))


def token_holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Who holds each token, and how unevenly."""
    return holders.token_holder_concentration(Lake(spark, root).coin_objects)


def daily_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return chain.daily_chain_activity(chain.accepted_transactions(lake.checkpoints, lake.transactions))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    return chain.flatten_events(Lake(spark, root).transactions)


def build_event_index(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return chain.build_event_index(chain.flatten_events(lake.transactions), lake.checkpoints)


def checkpoint_transactions(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return chain.checkpoint_transactions(lake.checkpoints, lake.transactions)


def checkpoint_blooms(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return chain.checkpoint_blooms(lake.checkpoints, chain.flatten_events(lake.transactions))


PROBE_KEYS = [f"{R.CETUS_CLMM}::pool::SwapEvent", STAKE_REQUEST, f"{R.SYSTEM}::validator::Nothing"]


def write_filter_index(spark: SparkSession, root: str, path: str) -> str:
    """Index the archive's event types and packages by filter bit."""
    lake = Lake(spark, root)
    chain.filter_slices(lake.checkpoints, chain.flatten_events(lake.transactions)).write.parquet(path)
    return path


def probe_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Index the archive, then look up three event types in the index alone."""
    index = write_filter_index(spark, root, work_path(spark, "filter_index"))
    return chain.probe_slices(spark.read.parquet(index), PROBE_KEYS)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return chain.event_type_counts(chain.flatten_events(Lake(spark, root).transactions))


def filter_txs_by_object(spark: SparkSession, root: str) -> DataFrame:
    return chain.filter_txs_by_object(Lake(spark, root).transactions, ["0x2::coin::Coin"])


def type_catalog(spark: SparkSession, root: str) -> DataFrame:
    return chain.type_catalog(Lake(spark, root).transactions)


def extract_events(spark: SparkSession, root: str, before: str = "2024-05-20") -> DataFrame:
    return chain.extract_events(chain.flatten_events(Lake(spark, root).transactions),
                                list(R.SWAP_TOPICS.values()), before)


def to_topic_records(spark: SparkSession, root: str) -> DataFrame:
    records = chain.topic_records(chain.flatten_events(Lake(spark, root).transactions))
    out = work_path(spark, "topics")
    lake_io.write_topic_records(records, out, "events")
    return records


def publish_chain_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish checkpoints, transactions, events, index rows and prices; the
    records are read back from the sinks."""
    lake = Lake(spark, root)
    records = topics.chain_topics(lake.checkpoints, lake.transactions, lake.price_feeds)
    out = work_path(spark, "chain_topics")
    lake_io.publish_topics(records, out)
    return spark.read.schema(records.schema).json(out).select(*records.columns)


def export_raw_trades(spark: SparkSession, root: str, day: str = "2024-05-07") -> DataFrame:
    rows = chain.raw_pool_swaps(chain.flatten_events(Lake(spark, root).transactions), day,
                                R.SWAP_TOPICS["aftermath_pool"])
    return lake_io.write_raw_trades_csv(rows, work_path(spark, f"raw_trades-{day}"))


def export_events_day(spark: SparkSession, root: str, day: str = "2024-05-07",
                      event_type: str = STAKE_REQUEST) -> DataFrame:
    rows = ev.export_events_day(Lake(spark, root).chain_events, day, event_type)
    safe = event_type.replace(":", "_")
    return lake_io.write_json_export(rows, f"{work_path(spark, 'export')}/{day}/{safe}")


# ---------------------------------------------------------------- audits

def missing_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return audit.missing_checkpoints(spark, lake.block_status, lake.checkpoints)


def reconcile_event_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Events the topic lost, invented, repeated or changed, by the archive."""
    lake = Lake(spark, root)
    return audit.reconcile_event_delivery(chain.flatten_events(lake.transactions), lake.chain_events)


def retry_unfinished_checkpoints(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Recovery run: try all unfinished checkpoints again, write the status
    table with their new statuses, and archive what the recovered ones hold.
    ``archive`` is the folder of archived transactions, by default a new one."""
    lake, out = Lake(spark, root), work_path(spark, "recovery")
    tried = lake_io.materialize(audit.retry_unfinished(lake.block_status, lake.checkpoints, lake.transactions), "retries")
    changed = tried.select("id", F.col("old_status").alias("status"), "new_status")
    lake.block_status.join(changed, ["id", "status"], "left") \
        .withColumn("status", F.coalesce("new_status", "status")).select(*lake.block_status.columns) \
        .write.parquet(f"{out}/block_status")
    recovered = tried.where(F.col("new_status") == audit.DONE).select("block_number").distinct()
    landed = lake.transactions.join(recovered, as_long("checkpoint") == F.col("block_number"), "left_semi")
    rows = chain.accepted_transactions(lake.checkpoints, landed)
    kept = [c for c in lake.transactions.columns if c != "datekey"]
    lake_io.add_to_archive(rows.select(*kept, F.col("day").alias("datekey")), archive or f"{out}/transactions", "digest")
    return tried


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return audit.ingest_lag(lake.block_status, lake.checkpoints)


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingest_backlog(Lake(spark, root).block_status)


# ---------------------------------------------------------------- events

def approx_daily_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return ev.approx_daily_active_senders(Lake(spark, root).chain_events)


def assign_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    return ev.assign_day_partitions(Lake(spark, root).chain_events)


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.route_events(Lake(spark, root).chain_events)


def checkpoint_range(spark: SparkSession, root: str, lo: int = 31005000, hi: int = 31020000) -> DataFrame:
    return ev.checkpoint_range(Lake(spark, root).chain_events, lo, hi)


REJECT_ROUTES = {
    R.SWAP_TOPICS["cetus"]: ("swap", "pool"),
    R.SWAP_TOPICS["turbos"]: ("swap", "pool"),
    R.SWAP_TOPICS["kriya"]: ("swap", "pool_id"),
    f"{R.NAVI}::lending::DepositEvent": ("lending", None),
    f"{R.NAVI}::lending::BorrowEvent": ("lending", None),
}
REJECT_SIBLINGS = {
    f"{R.NAVI}::lending::DepositEvent": R.NAVI_POOL_DEPOSIT,
    f"{R.NAVI}::lending::BorrowEvent": R.NAVI_POOL_WITHDRAW,
}


def rejected_events(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return tr.rejected_events(lake.chain_events, lake.pools, REJECT_ROUTES, REJECT_SIBLINGS)


# ---------------------------------------------------------------- trades

def _swaps(spark, root, handler):
    lake = Lake(spark, root)
    return tr.swaps(lake.chain_events, lake.pools, lake.tokens, [handler]).select(*tr.TRADE_COLUMNS)


def swaps_cetus(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "cetus")


def swaps_kriya(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "kriya")


def swaps_flowx_v2(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "flowx_v2")


def swaps_turbos(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "turbos")


def swaps_flowx_v3(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "flowx_v3")


def swaps_aftermath_router(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "aftermath_router")


def swaps_aftermath_pool(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "aftermath_pool")


def swaps_suiswap(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "suiswap")


def swaps_bluemove(spark: SparkSession, root: str) -> DataFrame:
    return _swaps(spark, root, "bluemove")


def attach_pool(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded swap with its pool's exchange, tokens, decimals, LP
    type and fee; swaps naming a pool the table lacks keep nulls and
    ``known_pool`` false.  The pool table is a dimension, broadcast after
    a size check, so the swaps are never shuffled for it."""
    from chainlake.operators.dims import pool_dim
    lake = Lake(spark, root)
    trades = tr.swaps(lake.chain_events, lake.pools, lake.tokens).select("tx_hash", "log_index", "block",
                                                                         "pool_address")
    dim = checked_broadcast(pool_dim(lake.pools).withColumn("known_pool", F.lit(True)))
    out = trades.join(dim, trades["pool_address"] == dim["pool_key"], "left")
    return out.select("tx_hash", "log_index", "block", "pool_address", "exchange_name", "token0", "dec0",
                      "token1", "dec1", "lp_type", "fee", F.coalesce("known_pool", F.lit(False)).alias("known_pool"))


def load_quotes(spark: SparkSession, root: str) -> DataFrame:
    return _quotes(Lake(spark, root))


def nearest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Nearest quote of every base token at each native staking request."""
    lake = Lake(spark, root)
    e = ev.events_of_type(lake.chain_events, exact=[STAKE_REQUEST]).where(F.col("timestamp_ms").isNotNull())
    out = qu.nearest_quotes_of_all(e.select("tx_digest", "event_seq", "timestamp_ms"),
                                   lake.base_tokens.select("token_address", "asset_id"), _quotes(lake))
    return out.select("tx_digest", "event_seq", "token_address", "asset_id", "quote_ms",
                      F.coalesce("price", F.lit(0.0)).alias("price"))


def attach_gas_fee(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    e = ev.distinct_events(lake.chain_events).where(F.col("timestamp_ms").isNotNull())
    out = tr.attach_gas_fee(e, lake.base_tokens, _quotes(lake))
    return out.select("tx_digest", "event_seq", "gas_raw", "native_price", "fee")


def _valued(spark, root, dedupe=True) -> DataFrame:
    """Every trade of the history, valued once (the quoted trades are
    written as an intermediate table rather than decoded three times)."""
    lake = Lake(spark, root)
    return tr.build_trades(lake.chain_events, lake.pools, lake.tokens, lake.base_tokens, _quotes(lake),
                           dedupe=dedupe, materialize=True)


def value_trades(spark: SparkSession, root: str) -> DataFrame:
    return _valued(spark, root).select("tx_hash", "log_index", "block", "from_token_address",
                                       "to_token_address", "quanlity_in", "quanlity_out", "amount_usd",
                                       "value_rule")


def swap_trades(spark: SparkSession, root: str) -> DataFrame:
    """The whole swap indexer, appended to a trade table by natural key."""
    trades = _valued(spark, root).select(*tr.STORED_TRADE_COLUMNS)
    out = work_path(spark, "trades")
    trades.limit(0).write.parquet(out)
    return lake_io.append_new(spark, out, trades, ["tx_hash", "log_index"])


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades decoded from every delivery (redeliveries included), kept
    once per natural key."""
    return tr.dedupe_trades(_valued(spark, root, dedupe=False).select(*tr.STORED_TRADE_COLUMNS))


def trade_legs(spark: SparkSession, root: str) -> DataFrame:
    return tr.trade_legs(_valued(spark, root)).drop("amount_usd")


def dex_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price candles and volume per token over all swaps."""
    return mk.candles(_valued(spark, root))


def pool_liquidity_depth(spark: SparkSession, root: str) -> DataFrame:
    """Active liquidity between neighbouring position bounds of every pool."""
    lake = Lake(spark, root)
    return mk.pool_liquidity_depth(lake.clmm_positions, lake.pools)


def trailing_vwap(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    decoded = tr.swaps(lake.chain_events, lake.pools, lake.tokens)
    quoted = tr.quote_value(decoded, lake.base_tokens, _quotes(lake))
    donors = quoted.where(F.col("base_side").isNotNull()).withColumn("amount_usd", F.col("quote_usd"))
    return tr.trailing_vwap(donors, "out").withColumn("side", F.lit("out")) \
        .unionByName(tr.trailing_vwap(donors, "in").withColumn("side", F.lit("in"))) \
        .select(F.col("token").alias("token_address"), F.col("h").alias("block"), "side", "vwap", "n_donors")


def propagate_fallback_prices(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    decoded = tr.swaps(lake.chain_events, lake.pools, lake.tokens)
    out = tr.propagate_fallback(decoded, lake.base_tokens, _quotes(lake))
    return out.select("tx_hash", "log_index", "block", "from_token_address", "to_token_address",
                      "amount_usd", "value_rule", "round")


def resume_points(spark: SparkSession, root: str, cutoff: int = 31500000) -> DataFrame:
    return tr.resume_points(swaps_cetus(spark, root), cutoff)


def wallet_trades(spark: SparkSession, root: str) -> DataFrame:
    return sv.wallet_trades(_valued(spark, root), WALLET_TRADES_SINCE, 50, 0).select(
        "origin_sender_address", "rank", "tx_hash", "log_index", "timestamp", "from_token_address",
        "to_token_address", "quanlity_in", "quanlity_out", "amount_usd", "exchange_name")


def discover_pools(spark: SparkSession, root: str) -> DataFrame:
    """Pools named by swap events but missing from the pool table; tokens
    are the first two type arguments of the pool object as it appears in
    the transactions' object changes, decimals from the token table."""
    lake = Lake(spark, root)
    seen = tr.swap_events(lake.chain_events, list(tr.POOL_HANDLERS)).select(
        "handler", F.coalesce(F.get_json_object("parsed_json", "$.pool"),
                              F.get_json_object("parsed_json", "$.pool_id")).alias("pool")) \
        .where(F.col("pool").isNotNull()).dropDuplicates(["pool"])
    missing = seen.join(lake.pools.select("pool"), "pool", "left_anti")
    objects = lake.transactions.select(F.explode("objectChanges").alias("o")).select(
        F.col("o.objectId").alias("pool"), F.col("o.objectType").alias("object_type")) \
        .where(F.col("object_type").isNotNull()).dropDuplicates(["pool"])
    from chainlake.functions.movetypes import type_args
    from chainlake.operators.dims import token_decimals
    j = missing.join(objects, "pool", "left").withColumn("_args", type_args("object_type"))
    dec = checked_broadcast(token_decimals(lake.tokens))
    j = j.withColumn("token0", canonical_coin(F.get("_args", 0))).withColumn("token1", canonical_coin(F.get("_args", 1)))
    j = j.join(dec.select(F.col("coin").alias("token0"), F.col("decimals").alias("d0")), "token0", "left") \
        .join(dec.select(F.col("coin").alias("token1"), F.col("decimals").alias("d1")), "token1", "left")
    exch = F.coalesce(*[F.when(F.col("handler") == h, F.lit(R.SWAP_EXCHANGES[h])) for h in tr.POOL_HANDLERS])
    return j.select("pool", "token0", F.coalesce("d0", F.lit(9)).alias("token0_decimal"), "token1",
                    F.coalesce("d1", F.lit(9)).alias("token1_decimal"),
                    F.lit(None).cast("double").alias("fee"), exch.alias("exchange_name"),
                    F.lit(R.CHAIN).alias("chain"), "object_type")


# ---------------------------------------------------------------- prices

def _head(lake: Lake) -> tuple[int, int]:
    row = lake.checkpoints.select(as_long("sequenceNumber").alias("s"), as_long("timestampMs").alias("t")) \
        .where("s is not null and t is not null").orderBy(F.col("s").desc()).first()
    return int(row["s"]), int(row["t"])


def price_feed_tick(spark: SparkSession, root: str) -> DataFrame:
    """The flagship tick at the chain head.

    Only the blocks the tick can use are decoded: its own window of
    checkpoints and the trailing-VWAP lookback before it.  The event filter
    sits under the dedupe and the decoders, so a tick costs the same on a
    week of history as on years of it."""
    lake = Lake(spark, root)
    head, head_ms = _head(lake)
    lo = head - pr.HEAD_WINDOW - (tr.VWAP_WINDOW_BLOCKS - 1)
    events = lake.chain_events.where(as_long("checkpoint").between(lo, head))
    # The filter goes by block number alone: a wrong time on some checkpoint
    # must not hide events from the tick.
    valued = tr.value_trades(tr.swaps(events, lake.pools, lake.tokens), lake.base_tokens, _quotes(lake))
    return pr.price_feed_tick(valued, lake.tokens, head, head_ms)


def _valued_without_gas(lake: Lake) -> DataFrame:
    """Decoded and USD-valued trades, without the gas fee the feed never
    reads."""
    decoded = tr.swaps(lake.chain_events, lake.pools, lake.tokens)
    return tr.value_trades(decoded, lake.base_tokens, _quotes(lake), materialize=True)


def price_feed_history(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return pr.price_feed_history(_valued_without_gas(lake), lake.tokens, lake.checkpoints)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return pr.latest_prices(Lake(spark, root).price_feeds)


def price_asof_stake(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    e = ev.events_of_type(lake.chain_events, exact=[STAKE_REQUEST]).where(F.col("timestamp_ms").isNotNull())
    e = e.withColumn("_coin", F.lit(R.NATIVE_COIN))
    e = pr.price_asof(e, lake.price_feeds, token_col="_coin", time_col="timestamp_ms", prefix="")
    amount = scale_raw(raw_digits(F.get_json_object("parsed_json", "$.amount")), F.lit(9))
    return e.select("tx_digest", "event_seq", amount.alias("amount"), "price",
                    F.col("symbol").alias("token_symbol"), (amount * F.col("price")).alias("value"))


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.top_tokens(lake.tokens, lake.price_feeds, TOP_TOKENS_AS_OF, 50, 0)


def token_detail(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.token_detail(lake.tokens, lake.price_feeds)


def top_yields(spark: SparkSession, root: str) -> DataFrame:
    return sv.top_yields(Lake(spark, root).vaults, TOP_YIELDS_AS_OF)


def token_holdings(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.token_holdings(lake.coin_objects, lake.tokens, lake.price_feeds)


def fill_token_supply(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.fill_token_supply(lake.tokens, sv.supply_from_coins(lake.coin_objects))


READ_TABLE_EXCHANGES = ["CETUS", "Kriya", "TurbosFinance"]


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Second page (rows 11-20) of the pools of three DEXes whose first
    token's type contains 'a', by fee (highest first, unknown last), then
    pool id."""
    return sv.read_table(Lake(spark, root).pools, equals={"chain": R.CHAIN},
                         within={"exchange_name": READ_TABLE_EXCHANGES}, contains={"token0": "a"},
                         columns=["pool", "exchange_name", "token0", "token1", "fee", "tick"],
                         order=["fee desc", "pool"], limit=10, offset=10)


def canonicalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    return sv.canonicalize_tokens(Lake(spark, root).tokens)


def scale_amounts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.scale_amounts(lake.coin_objects, lake.tokens)


def discover_tokens(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sv.discover_tokens(lake.pools, lake.coin_objects, lake.tokens)


# ---------------------------------------------------------------- ledgers

def _ledger_inputs(spark, root):
    lake = Lake(spark, root)
    return lake, (lake.chain_events, lake.pools, lake.tokens, lake.price_feeds, lake.base_tokens,
                  _quotes(lake))


def ledger_clmm_cetus(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_clmm(*args, protocols=["CETUS"], with_gas=False).select(
        "tx_hash", "log_index", "owner", "position", "pool", "action", "token_a", "token_a_quality",
        "token_a_price", "token_b", "token_b_quality", "token_b_price", "ticklower", "tickupper", "block",
        "timestamp", "protocol", "chain")


def ledger_amm_kriya(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_amm(*args, protocols=["Kriya"], with_gas=False).select(
        "tx_hash", "log_index", "owner", "position", "action", "token_a", "token_a_quality", "token_a_price",
        "token_b", "token_b_quality", "token_b_price", "lp_amount", "block", "protocol", "chain")


def ledger_amm_pairs(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_amm(*args, protocols=["FlowX", "BlueMove", "SuiSwap"])


def ledger_lending_navi(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_lending(*args, protocols=["Navi"], with_gas=False).select(
        "tx_hash", "log_index", "owner", "position", "action", "token_input", "token_input_quality",
        "token_input_price", "token_output", "token_output_quality", "token_output_price", "protocol")


def ledger_lending_scallop(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_lending(*args, protocols=["Scallop"])


def ledger_stake_native(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["Native Staking"], with_gas=False).select(
        "tx_hash", "log_index", "owner", "position", "action", "input_type", "token_input",
        "token_input_quality", "token_input_price", "token_output", "token_output_quality",
        "token_output_price", "block", "protocol")


def ledger_stake_protocols(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["CETUS", "Scallop", "Kriya", "AftermathFinance"])


def ledger_clmm_turbos(spark: SparkSession, root: str) -> DataFrame:
    """Concentrated-liquidity ledger of the second DEX (the pool is the
    position)."""
    _, args = _ledger_inputs(spark, root)
    return L.ledger_clmm(*args, protocols=["TurbosFinance"])


def ledger_amm_flowx(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_amm(*args, protocols=["FlowX"])


def ledger_amm_bluemove(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_amm(*args, protocols=["BlueMove"])


def ledger_amm_suiswap(spark: SparkSession, root: str) -> DataFrame:
    _, args = _ledger_inputs(spark, root)
    return L.ledger_amm(*args, protocols=["SuiSwap"])


def ledger_stake_cetus(spark: SparkSession, root: str) -> DataFrame:
    """Token locks and LP farms of the first DEX."""
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["CETUS"])


def ledger_stake_scallop(spark: SparkSession, root: str) -> DataFrame:
    """Stake pools and vote-escrow mints of the receipt-lending protocol."""
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["Scallop"])


def ledger_stake_kriya(spark: SparkSession, root: str) -> DataFrame:
    """LP farm stakes, unstakes and claims of the spot DEX."""
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["Kriya"])


def ledger_stake_aftermath(spark: SparkSession, root: str) -> DataFrame:
    """Staked multi-asset LP positions, with one row per harvested reward
    coin."""
    _, args = _ledger_inputs(spark, root)
    return L.ledger_stake(*args, protocols=["AftermathFinance"])


def ledger_cfmm_aftermath(spark: SparkSession, root: str) -> DataFrame:
    lake, args = _ledger_inputs(spark, root)
    return L.ledger_cfmm(lake.chain_events, lake.tokens, lake.price_feeds, lake.base_tokens, args[-1],
                         with_gas=False).select(
        "tx_hash", "log_index", "owner", "pool", "action", "token_input", "token_output", "lp_amount",
        "protocol")


LEDGER_SUMMARY = ["ledger", "id", "tx_hash", "log_index", "owner", "position", "action", "protocol",
                  "block", "timestamp", "fee", "native_price", "row"]


def defi_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """All 45 handlers into the five ledgers, appended to ledger tables
    under one folder; returns the rows of all five in one long shape
    (ledger name, common columns, the full row as JSON).  The shared
    decoded events are persisted (memory, spilling to disk) for the five
    writes and released after them."""
    lake, args = _ledger_inputs(spark, root)
    out = work_path(spark, "ledgers")
    priced = L.priced_two_leg_events(*args).persist(StorageLevel.MEMORY_AND_DISK)
    tables = L.split_ledgers(priced, lake.chain_events, lake.tokens, lake.price_feeds, lake.base_tokens,
                             args[-1])
    parts = []
    for name, df in tables.items():
        df.limit(0).write.parquet(f"{out}/{name}")
        stored = lake_io.append_new(spark, f"{out}/{name}", df, ["id"])
        parts.append(stored.select(F.lit(name).alias("ledger"), *LEDGER_SUMMARY[1:-1],
                                   F.to_json(F.struct(*stored.columns)).alias("row")))
    priced.unpersist()
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Lending events of the indexed-balance protocol and the sibling pool event
# whose coin names their token.
NAVI_SIBLINGS = {
    f"{R.NAVI}::lending::DepositEvent": R.NAVI_POOL_DEPOSIT,
    f"{R.NAVI}::lending::RepayEvent": R.NAVI_POOL_DEPOSIT,
    f"{R.NAVI}::lending::WithdrawEvent": R.NAVI_POOL_WITHDRAW,
    f"{R.NAVI}::lending::BorrowEvent": R.NAVI_POOL_WITHDRAW,
}


def attach_sibling_event(spark: SparkSession, root: str) -> DataFrame:
    """Each lending event with the pool coin of the first (lowest-sequence)
    sibling pool event of its transaction; a missing sibling leaves it
    null.  Siblings are reduced to one row per (transaction, type) before
    the join, so it is an equi-join on the transaction digest."""
    lake = Lake(spark, root)
    e = ev.events_of_type(lake.chain_events, exact=list(NAVI_SIBLINGS))
    kind = None
    for t, sib in NAVI_SIBLINGS.items():
        kind = F.when(F.col("event_type") == t, sib) if kind is None else kind.when(F.col("event_type") == t, sib)
    e = e.select("tx_digest", "event_seq", "event_type", kind.alias("sibling_type"))
    sibs = None
    for sib in sorted(set(NAVI_SIBLINGS.values())):
        part = L.first_sibling(lake.chain_events, sib, {"pool": "sibling_pool"}) \
            .withColumn("sibling_type", F.lit(sib))
        sibs = part if sibs is None else sibs.unionByName(part)
    return e.join(sibs, ["tx_digest", "sibling_type"], "left") \
        .select("tx_digest", "event_seq", "event_type", "sibling_type", "sibling_pool")


# ---------------------------------------------------------------- positions

def _clmm_ledger(spark, root):
    _, args = _ledger_inputs(spark, root)
    return L.ledger_clmm(*args, protocols=["CETUS"], with_gas=False)


def trader_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every trader over all valued swaps, open positions at the newest feed price."""
    lake = Lake(spark, root)
    return profit.trader_pnl(_valued_without_gas(lake), pr.latest_prices(lake.price_feeds.where(F.col("chain") == R.CHAIN)))


def position_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    return pos.position_cost_basis(_clmm_ledger(spark, root))


def protocol_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    """What every wallet put into its positions of all protocols, over all ledgers and past lending."""
    lake, args = _ledger_inputs(spark, root)
    ledgers = [
        L.ledger_clmm(*args, protocols=["CETUS"], with_gas=False),
        L.ledger_amm(*args, protocols=["Kriya", "FlowX", "BlueMove", "SuiSwap"], with_gas=False),
        L.ledger_lending(*args, protocols=["Navi", "Scallop"], with_gas=False),
        L.ledger_stake(*args, protocols=["Native Staking"], with_gas=False),
        lake.lending_ledger]
    legs = pos.provided_legs(L.ledger_cfmm(lake.chain_events, lake.tokens, lake.price_feeds, lake.base_tokens, args[-1],
                                           with_gas=False), "pool")
    for ledger in ledgers:
        legs = legs.unionByName(pos.provided_legs(ledger))
    return pos.protocol_cost_basis(legs)


def _gas_by_tx(lake: Lake) -> DataFrame:
    from chainlake.functions import gas_total
    return ev.normalize_events(lake.chain_events).select(F.col("tx_digest").alias("tx_hash"),
                                                         gas_total("gas_used").alias("gas_raw")) \
        .dropDuplicates(["tx_hash"])


def position_income(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return pos.position_income(_clmm_ledger(spark, root), _gas_by_tx(lake))


def positions_clmm(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return pos.positions_clmm(lake.clmm_positions, lake.pools, lake.price_feeds, POSITIONS_AS_OF).select(
        "owner", "position", "pool", "amount_a", "amount_b", "lower_price", "upper_price", "current_price",
        "in_range", "fee_a", "fee_b", "value", "tag")


def wallet_net_worth(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    holdings = sv.token_holdings(lake.coin_objects, lake.tokens, lake.price_feeds)
    clmm = pos.positions_clmm(lake.clmm_positions, lake.pools, lake.price_feeds, POSITIONS_AS_OF)
    return pos.wallet_net_worth(holdings, clmm)


def position_pnl(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    valued = pos.positions_clmm(lake.clmm_positions, lake.pools, lake.price_feeds, POSITIONS_AS_OF)
    ledger = _clmm_ledger(spark, root)
    return pos.position_pnl(valued, pos.position_cost_basis(ledger),
                            pos.position_income(ledger, _gas_by_tx(lake)))


# ---------------------------------------------------------------- user indexers

GAME_PACKAGE = "0x725feb4ea245cfbc7d24c372e20722829cdb4b8a70620802347428a07b0b8bb2"


def run_indexer(spark: SparkSession, root: str) -> DataFrame:
    """Two user handlers, both over whole tables: game results from
    'arena::Played' events, and the coin balance changes of transactions
    that touch coin objects, unioned into one long output."""
    from chainlake.operators.indexer import IndexerSpec, run_indexer as run
    lake = Lake(spark, root)
    played = IndexerSpec(
        name="arena_scores", prefixes=(f"{GAME_PACKAGE}::arena::Played",),
        payload_ddl="player string, score string, note string",
        columns={"subject": lambda p: p["player"], "value": lambda p: as_long(p["score"]).cast("double"),
                 "detail": lambda p: p["note"]})
    coins = IndexerSpec(
        name="coin_moves", object_types=("0x2::coin::Coin",),
        columns={"subject": lambda t: F.get_json_object(t["transaction"]["data"], "$.sender"),
                 "value": lambda t: F.aggregate(t["balanceChanges"], F.lit(0.0),
                                                lambda acc, b: acc + F.abs(as_long(b["amount"]).cast("double"))),
                 "detail": lambda t: F.array_join(F.array_distinct(t["balanceChanges"]["coinType"]), ",")})
    a = run(lake.chain_events, played).select(F.lit("arena_scores").alias("handler"),
                                              F.col("tx_digest").alias("key"), "checkpoint", "subject",
                                              "value", "detail")
    b = run(lake.transactions, coins).select(F.lit("coin_moves").alias("handler"), F.col("digest").alias("key"),
                                             "checkpoint", "subject", "value", "detail")
    return a.unionByName(b)


# ---------------------------------------------------------------- nfts

def _nfts(spark: SparkSession, root: str) -> DataFrame:
    from chainlake.operators import nft
    lake = Lake(spark, root)
    objects = nft.object_snapshot(lake.transactions)
    displays = nft.display_fields(ev.normalize_events(lake.chain_events))
    return nft.nft_inventory(objects, displays, nft.kiosk_caps(lake.transactions))


def nft_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _nfts(spark, root)


def nft_collections(spark: SparkSession, root: str) -> DataFrame:
    from chainlake.operators import nft
    return nft.nft_collections(_nfts(spark, root))
