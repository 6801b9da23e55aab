"""Reference SQL, in DuckDB's dialect, stating what jobs return.

Each constant is a single SELECT over the lake's tables registered as
views under their names.  They restate the job's definition in plain SQL,
independently of the Spark plan, and the test suite compares the two.
"""

from __future__ import annotations


def _int(x: str) -> str:
    """Text as a 64-bit integer, null unless plain digits."""
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _pos(x: str) -> str:
    return f"(CASE WHEN {_int(x)} > 0 THEN {_int(x)} END)"


def _prefixed(x: str) -> str:
    return f"(CASE WHEN {x} <> '' AND NOT starts_with({x}, '0x') THEN '0x' || {x} ELSE {x} END)"


def _canon(x: str) -> str:
    """Canonical coin type: '0x' added, package address zeros stripped."""
    p = _prefixed(x)
    head = f"split_part({p}, '::', 1)"
    return (f"(CASE WHEN regexp_full_match({head}, '0x[0-9a-fA-F]+') THEN '0x' || "
            f"coalesce(nullif(ltrim(substr({head}, 3), '0'), ''), '0') || substr({p}, length({head}) + 1) "
            f"ELSE {p} END)")


def _raw(x: str) -> str:
    """Raw amount digits with an optional trailing 'n'."""
    return f"nullif(regexp_extract({x}, '^([0-9]+)n?$', 1), '')"


def _scale(raw: str, dec: str) -> str:
    return f"TRY_CAST({raw} || 'e-' || CAST({dec} AS VARCHAR) AS DOUBLE)"


def _day(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND strftime(TRY_CAST({x} AS DATE), '%Y-%m-%d') = {x} THEN TRY_CAST({x} AS DATE) END)")


def _gas(m: str) -> str:
    return (f"CAST(list_sum(list_transform(map_values({m}), lambda v: coalesce(CAST({_int('v')} AS DECIMAL(38,0)), 0)))"
            f" AS DECIMAL(20,0))")


def _json_ok(x: str) -> str:
    return f"(json_valid({x}) AND json_type({x}) = 'OBJECT')"


def _ms_to_date(ms: str) -> str:
    return f"CAST(make_timestamp(({ms}) * 1000) AS DATE)"


CETUS = "0x1eabed72c53feb3805120a081dc15963c204dc8d091542592abaf7a35689b2fb"
KRIYA = "0xa0eba10b173538c8fecca1dff298e488402cc9ff374f8a12ca7758eebe830b66"
FLOWX = "0xba153169476e8c3114962261d1edc70de5ad9781b83cc617ecc8c1923191cae0"
NAVI = "0xd899cf7d2b5db716bd2cf55599fb0d5ee38a3061e7b6bb6eebf73fa5bc4c81ca"
AFTERMATH_POOLS = "0xefe170ec0be4d762196bedecd7a065816576198a6527c99282a2551aaa7da38c"
STAKE_REQUEST = "0x3::validator::StakingRequestEvent"

_FLAT_EVENTS = f"""
  SELECT e.id.txDigest AS tx_digest, {_int('e.id.eventSeq')} AS event_seq, {_int('t.checkpoint')} AS checkpoint,
         {_day('t.datekey')} AS datekey, e.packageId AS package_id, e.transactionModule AS transaction_module,
         e.sender AS sender, e.type AS event_type, e.parsedJson AS parsed_json,
         coalesce({_pos('e.timestampMs')}, {_int('t.timestampMs')}) AS timestamp_ms,
         t.effects.gasUsed AS gas_used
  FROM (SELECT *, unnest(events) AS e FROM transactions
        WHERE digest IS NOT NULL AND {_int('checkpoint')} IS NOT NULL) t
"""

FLATTEN_EVENTS_SQL = f"""
SELECT DISTINCT ON (tx_digest, event_seq) * FROM ({_FLAT_EVENTS}) x
ORDER BY tx_digest, event_seq, checkpoint, timestamp_ms, datekey, event_type, parsed_json
"""

_CP_REASON = f"""CASE WHEN epoch IS NULL OR epoch = '' THEN 'missing_epoch'
     WHEN {_int('sequenceNumber')} IS NULL THEN 'bad_sequence'
     WHEN digest IS NULL OR digest = '' THEN 'missing_digest'
     WHEN {_int('timestampMs')} IS NULL THEN 'bad_time' END"""
_TX_OWN = f"""CASE WHEN digest IS NULL OR digest = '' THEN 'missing_digest'
     WHEN {_int('checkpoint')} IS NULL THEN 'bad_checkpoint'
     WHEN {_int('timestampMs')} IS NULL THEN 'bad_time' END"""

_TX_REASONS = f"""
  SELECT *, coalesce(own, CASE WHEN num IS NOT NULL AND bool_or(own IS NOT NULL) OVER (PARTITION BY num)
                              THEN 'failed_checkpoint' END) AS reject_reason
  FROM (SELECT *, {_int('checkpoint')} AS num, {_TX_OWN} AS own FROM transactions) t
"""

VALIDATE_RECORDS_SQL = f"""
SELECT 'checkpoint' AS kind, sequenceNumber AS record_id, {_CP_REASON} AS reject_reason FROM checkpoints
UNION ALL
SELECT 'transaction', digest, reject_reason FROM ({_TX_REASONS}) r
"""

_ACCEPTED = f"""
  SELECT DISTINCT ON (digest) * FROM ({_TX_REASONS}) r
  WHERE reject_reason IS NULL
    AND num IN (SELECT {_int('sequenceNumber')} FROM checkpoints WHERE ({_CP_REASON}) IS NULL)
  ORDER BY digest, num, {_int('timestampMs')}, coalesce({_day('datekey')}, {_ms_to_date(_int('timestampMs'))})
"""

CHAIN_ARCHIVE_BACKFILL_SQL = f"""
SELECT digest, num AS checkpoint,
       coalesce({_day('datekey')}, {_ms_to_date(_int('timestampMs'))}) AS datekey,
       {_int('timestampMs')} AS timestamp_ms, CAST(len(events) AS INTEGER) AS n_events,
       effects.status.status AS status
FROM ({_ACCEPTED}) a
"""

COMPACT_ARCHIVE_SQL = f"""
SELECT * FROM (
  SELECT digest, num AS checkpoint,
         coalesce({_day('datekey')}, {_ms_to_date(_int('timestampMs'))}) AS datekey,
         {_int('timestampMs')} AS timestamp_ms, CAST(len(events) AS INTEGER) AS n_events,
         effects.status.status AS status, {_gas('effects.gasUsed')} AS gas_total
  FROM ({_ACCEPTED}) a) x
WHERE datekey >= DATE '2024-05-03' AND datekey < DATE '2024-05-05'
"""

DAILY_CHAIN_ACTIVITY_SQL = f"""
SELECT coalesce({_day('datekey')}, {_ms_to_date(_int('timestampMs'))}) AS datekey,
       count(*) AS n_tx,
       sum(CASE WHEN coalesce(effects.status.status, '') <> 'success' THEN 1 ELSE 0 END) AS n_failed,
       sum(len(events)) AS n_events,
       count(DISTINCT json_extract_string("transaction".data, '$.sender')) AS n_senders,
       CAST(sum({_gas('effects.gasUsed')}) AS DECIMAL(20,0)) AS gas_total
FROM ({_ACCEPTED}) a GROUP BY 1
"""

BUILD_EVENT_INDEX_SQL = f"""
SELECT DISTINCT c.datekey AS date_key, c.digest AS checkpoint_digest, c.seq AS checkpoint_seq,
       e.tx_digest, e.event_seq, e.package_id, e.event_type
FROM ({FLATTEN_EVENTS_SQL}) e
JOIN (SELECT DISTINCT ON (seq) {_int('sequenceNumber')} AS seq, digest, datekey FROM checkpoints
      WHERE digest IS NOT NULL AND {_int('sequenceNumber')} IS NOT NULL ORDER BY seq, digest, datekey) c
  ON e.checkpoint = c.seq
"""

CHECKPOINT_TRANSACTIONS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT {_int('sequenceNumber')} AS checkpoint_seq, unnest(transactions) AS tx_digest
  FROM checkpoints WHERE {_int('sequenceNumber')} IS NOT NULL),
landed AS (SELECT DISTINCT digest, {_int('checkpoint')} AS num FROM transactions)
SELECT l.checkpoint_seq, l.tx_digest,
       EXISTS (SELECT 1 FROM landed d WHERE d.digest = l.tx_digest AND d.num = l.checkpoint_seq) AS landed
FROM listed l
"""

EVENT_TYPE_COUNTS_SQL = f"""
SELECT datekey, split_part(event_type, '<', 1) AS base_type, count(*) AS n_events,
       count(DISTINCT sender) AS n_senders
FROM ({FLATTEN_EVENTS_SQL}) f GROUP BY 1, 2
"""

EXTRACT_EVENTS_SQL = f"""
SELECT tx_digest, event_seq, checkpoint, event_type, parsed_json, timestamp_ms
FROM ({FLATTEN_EVENTS_SQL}) f
WHERE datekey < DATE '2024-05-20' AND (
  starts_with(event_type, '{CETUS}::pool::SwapEvent')
  OR starts_with(event_type, '0x91bfbc386a41afcfd9b2533058d7e915a1d3829089cc268ff4333d54d6339ca1::pool::SwapEvent')
  OR starts_with(event_type, '{KRIYA}::spot_dex::SwapEvent')
  OR starts_with(event_type, '{FLOWX}::pair::Swapped')
  OR starts_with(event_type, '0x25929e7f29e0a30eb4e692952ba1b5b65a3a4d65ab5f2a32e1ba3edcb587f26d::pool::Swap')
  OR starts_with(event_type, '0xdc15721baa82ba64822d585a7349a1508f76d94ae80e899b06e48369c257750e::swap_cap::SwapCompletedEvent')
  OR starts_with(event_type, '{AFTERMATH_POOLS}::events::SwapEvent')
  OR starts_with(event_type, '0x361dd589b98e8fcda9a7ee53b85efabef3569d00416640d2faa516e3801d7ffc::pool::SwapTokenEvent')
  OR starts_with(event_type, '0xb24b6789e088b876afabca733bed2299fbc9e2d6369be4d1acfa17d8145454d9::swap::Swap_Event'))
"""

FILTER_TXS_BY_OBJECT_SQL = f"""
SELECT DISTINCT ON (digest) digest, {_int('checkpoint')} AS checkpoint FROM transactions
WHERE digest IS NOT NULL AND len(list_filter(objectChanges,
  lambda o: o.objectType = '0x2::coin::Coin' OR starts_with(o.objectType, '0x2::coin::Coin<'))) > 0
ORDER BY digest, checkpoint
"""

ASSIGN_DAY_PARTITIONS_SQL = f"""
SELECT id.txDigest AS tx_digest, {_int('id.eventSeq')} AS event_seq,
       coalesce({_day('dateKey')}, {_ms_to_date(_int('timestampMs'))}) AS day
FROM chain_events
"""

CHECKPOINT_RANGE_SQL = f"""
SELECT DISTINCT id.txDigest AS tx_digest, {_int('id.eventSeq')} AS event_seq, {_int('checkpoint')} AS checkpoint
FROM chain_events WHERE {_int('checkpoint')} > 31005000 AND {_int('checkpoint')} < 31020000
"""

EXPORT_EVENTS_DAY_SQL = f"""
SELECT DISTINCT id.txDigest AS tx_digest, {_int('id.eventSeq')} AS event_seq, packageId AS package_id,
       sender, parsedJson AS parsed_json, {_int('timestampMs')} AS timestamp_ms,
       {_int('checkpoint')} AS checkpoint
FROM chain_events WHERE dateKey = '2024-05-07' AND type = '{STAKE_REQUEST}'
"""

MISSING_CHECKPOINTS_SQL = f"""
SELECT n AS block_number FROM range(
  (SELECT min(block_number) FROM block_status),
  (SELECT max({_int('sequenceNumber')}) FROM checkpoints) - 10 + 1) r(n)
WHERE n NOT IN (SELECT block_number FROM block_status)
"""

INGEST_LAG_SQL = f"""
SELECT h.head, d.last_done, h.head - d.last_done AS lag
FROM (SELECT max({_int('sequenceNumber')}) AS head FROM checkpoints) h,
     (SELECT max(block_number) AS last_done FROM block_status WHERE status = 2 AND type = 0) d
"""

INGEST_BACKLOG_SQL = """
SELECT type, category, count(*) AS n, min(block_number) AS min_block, max(block_number) AS max_block
FROM (SELECT *, CASE WHEN status = 0 THEN 'not_ready' WHEN status = 3 THEN 'failed'
                     WHEN status = 1 AND updated_at < (SELECT max(updated_at) FROM block_status)
                          - INTERVAL 1 HOUR THEN 'stale' END AS category FROM block_status) s
WHERE category IS NOT NULL GROUP BY 1, 2
"""

LOAD_QUOTES_SQL = f"""
SELECT asset_id, ts AS timestamp_ms, max(price) AS price FROM (
  SELECT asset_id, {_int('k')} * 1000 AS ts, coalesce(v.v[1], 0.0) AS price
  FROM (SELECT asset_id, unnest(map_keys(data.points)) AS k, unnest(map_values(data.points)) AS v
        FROM quote_responses) p) q
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CANONICALIZE_TOKENS_SQL = f"""
SELECT id, token_address, {_canon('token_address')} AS canonical FROM tokens
"""

_TOKEN_DIM = f"""
  SELECT DISTINCT ON (coin) {_canon('token_address')} AS coin, * FROM tokens ORDER BY coin, id
"""

SCALE_AMOUNTS_SQL = f"""
SELECT c.object_id, c.coin_type, CAST(coalesce(t.token_decimals, 9) AS INTEGER) AS decimals,
       {_scale(f"coalesce({_raw('c.balance')}, '0')", 'coalesce(t.token_decimals, 9)')} AS amount
FROM (SELECT DISTINCT ON (object_id) * FROM coin_objects) c
LEFT JOIN ({_TOKEN_DIM}) t ON t.coin = {_canon('c.coin_type')}
"""

DISCOVER_TOKENS_SQL = f"""
SELECT DISTINCT a AS token_address, '' AS token_name, '' AS token_symbol, 9 AS token_decimals, 'SUI' AS chain
FROM (SELECT {_canon('token0')} AS a FROM pools UNION ALL SELECT {_canon('token1')} FROM pools
      UNION ALL SELECT {_canon('coin_type')} FROM coin_objects) s
WHERE a IS NOT NULL AND a NOT IN (SELECT {_canon('token_address')} FROM tokens)
"""

_LATEST = f"""
  SELECT DISTINCT ON (chain, coin) chain, coin AS token_address, id, price, timestamp
  FROM (SELECT *, {_canon('token_address')} AS coin FROM price_feeds) f
  ORDER BY chain, coin, timestamp DESC, id
"""

LATEST_PRICES_SQL = f"SELECT * FROM ({_LATEST}) l"

TOKEN_DETAIL_SQL = f"""
SELECT t.id, t.token_address, t.token_symbol, t.token_name, t.token_decimals, l.price,
       l.timestamp AS price_timestamp, coalesce(t.total_supply, 0) * l.price AS market_cap
FROM tokens t JOIN ({_LATEST}) l ON l.chain = t.chain AND l.token_address = {_canon('t.token_address')}
"""

TOKEN_HOLDINGS_SQL = f"""
SELECT c.owner, c.object_id, c.coin_type,
       CASE WHEN t.coin IS NULL THEN 'N/A' ELSE t.token_symbol END AS symbol,
       CASE WHEN t.coin IS NULL THEN 'N/A' ELSE t.token_name END AS name,
       {_scale(f"coalesce({_raw('c.balance')}, '0')", 'CASE WHEN t.coin IS NULL THEN 0 ELSE coalesce(t.token_decimals, 9) END')} AS amount,
       coalesce(l.price, 0.0) AS price,
       {_scale(f"coalesce({_raw('c.balance')}, '0')", 'CASE WHEN t.coin IS NULL THEN 0 ELSE coalesce(t.token_decimals, 9) END')}
         * coalesce(l.price, 0.0) AS quote
FROM (SELECT DISTINCT ON (object_id) * FROM coin_objects) c
LEFT JOIN ({_TOKEN_DIM}) t ON t.coin = {_canon('c.coin_type')}
LEFT JOIN ({_LATEST}) l ON l.chain = 'SUI' AND l.token_address = {_canon('c.coin_type')}
"""

TOP_TOKENS_SQL = f"""
WITH e AS (SELECT (epoch_ms(TIMESTAMP '2024-05-20 12:02:30') // 300000) * 300000 AS e),
feed AS (
  SELECT DISTINCT ON (chain, coin) chain, coin, price FROM (
    SELECT *, {_canon('token_address')} AS coin FROM price_feeds, e
    WHERE price IS NOT NULL AND timestamp BETWEEN e.e - 300000 AND e.e) f
  ORDER BY chain, coin, timestamp DESC, id),
ranked AS (
  SELECT t.coin AS token_address, t.token_symbol, f.price,
         coalesce(t.total_supply, 0) * f.price AS market_cap,
         coalesce(t.total_supply, 0) / pow(10.0, coalesce(t.token_decimals, 9)) * f.price AS market_cap_usd
  FROM ({_TOKEN_DIM}) t JOIN feed f ON f.chain = t.chain AND f.coin = t.coin)
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, token_address) AS INTEGER) AS rank, *
FROM ranked ORDER BY rank LIMIT 50
"""

TOP_YIELDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tvl DESC NULLS FIRST, apy DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, name, protocol, apy, apy_7_day, tvl, synced_at
FROM vaults WHERE chain = 'SUI' AND CAST(timezone('UTC', synced_at) AS DATE) = DATE '2024-05-20'
"""

READ_TABLE_SQL = """
SELECT pool, exchange_name, token0, token1, fee, tick FROM pools
WHERE chain = 'SUI' AND exchange_name IN ('CETUS', 'Kriya', 'TurbosFinance') AND contains(token0, 'a')
ORDER BY fee DESC NULLS LAST, pool, exchange_name NULLS FIRST, token0 NULLS FIRST, token1 NULLS FIRST,
         tick NULLS FIRST
LIMIT 10 OFFSET 10
"""

def _events(cond: str = "true") -> str:
    """Distinct events (one delivery per key, first by checkpoint, time,
    type, payload, sender) among deliveries matching ``cond``."""
    return f"""
  SELECT DISTINCT ON (tx_digest, event_seq) * FROM (
    SELECT id.txDigest AS tx_digest, {_int('id.eventSeq')} AS event_seq,
           {_int('checkpoint')} AS checkpoint, sender, type AS event_type, parsedJson AS parsed_json,
           {_pos('timestampMs')} AS timestamp_ms, gasUsed AS gas_used
    FROM chain_events) d
  WHERE {cond}
  ORDER BY tx_digest, event_seq, checkpoint, timestamp_ms, event_type, parsed_json, sender
"""


_EVENTS = _events()

_NAVI = "0xd899cf7d2b5db716bd2cf55599fb0d5ee38a3061e7b6bb6eebf73fa5bc4c81ca"
ATTACH_SIBLING_EVENT_SQL = f"""
WITH lend AS (
  SELECT tx_digest, event_seq, event_type,
         CASE WHEN event_type IN ('{_NAVI}::lending::DepositEvent', '{_NAVI}::lending::RepayEvent')
              THEN '{_NAVI}::pool::PoolDeposit' ELSE '{_NAVI}::pool::PoolWithdraw' END AS sibling_type
  FROM ({_events(f"event_type IN ('{_NAVI}::lending::DepositEvent', '{_NAVI}::lending::RepayEvent', "
                 f"'{_NAVI}::lending::WithdrawEvent', '{_NAVI}::lending::BorrowEvent')")})),
sib AS (
  SELECT DISTINCT ON (tx_digest, event_type) tx_digest, event_type AS sibling_type,
         CASE WHEN json_valid(parsed_json) AND json_type(parsed_json) = 'OBJECT'
              THEN json_extract_string(parsed_json, '$.pool') END AS sibling_pool
  FROM ({_events(f"event_type IN ('{_NAVI}::pool::PoolDeposit', '{_NAVI}::pool::PoolWithdraw')")})
  ORDER BY tx_digest, event_type, event_seq)
SELECT l.tx_digest, l.event_seq, l.event_type, l.sibling_type, s.sibling_pool
FROM lend l LEFT JOIN sib s ON l.tx_digest = s.tx_digest AND l.sibling_type = s.sibling_type
"""

_POOLS = f"""
  SELECT DISTINCT ON (pool) pool, {_canon('token0')} AS token0, token0_decimal AS dec0,
         {_canon('token1')} AS token1, token1_decimal AS dec1 FROM pools
"""

_TRADE_TAIL = """checkpoint AS block, tx_digest AS tx_hash, CAST(event_seq AS INTEGER) AS log_index"""

SWAPS_CETUS_SQL = f"""
WITH e AS (
  SELECT *, json_extract_string(parsed_json, '$.pool') AS pool,
         json_extract_string(parsed_json, '$.atob') AS atob,
         {_raw("json_extract_string(parsed_json, '$.amount_in')")} AS ain,
         {_raw("json_extract_string(parsed_json, '$.amount_out')")} AS aout
  FROM ({_events(f"starts_with(event_type, '{CETUS}::pool::SwapEvent')")}) x
  WHERE {_json_ok('parsed_json')})
SELECT {_TRADE_TAIL},
       CASE WHEN atob = 'true' THEN p.token0 ELSE p.token1 END AS from_token_address,
       CASE WHEN atob = 'true' THEN p.token1 ELSE p.token0 END AS to_token_address,
       '' AS sender_address, sender AS origin_sender_address,
       {_scale('ain', 'CASE WHEN atob = \'true\' THEN p.dec0 ELSE p.dec1 END')} AS quanlity_in,
       {_scale('aout', 'CASE WHEN atob = \'true\' THEN p.dec1 ELSE p.dec0 END')} AS quanlity_out,
       'CETUS' AS exchange_name, make_timestamp(timestamp_ms * 1000) AS timestamp, e.pool AS pool_address,
       'SUI' AS chain
FROM e JOIN ({_POOLS}) p ON p.pool = e.pool
WHERE atob IS NOT NULL AND ain IS NOT NULL AND aout IS NOT NULL
"""

SWAPS_KRIYA_SQL = f"""
WITH e AS (
  SELECT *, json_extract_string(parsed_json, '$.pool_id') AS pool,
         json_extract_string(parsed_json, '$.user') AS usr,
         {_raw("json_extract_string(parsed_json, '$.amount_in')")} AS ain,
         {_raw("json_extract_string(parsed_json, '$.amount_out')")} AS aout,
         trim(regexp_extract(event_type, '<(.*)>', 1)) AS targ
  FROM ({_events(f"starts_with(event_type, '{KRIYA}::spot_dex::SwapEvent')")}) x
  WHERE {_json_ok('parsed_json')}),
d AS (SELECT e.*, p.*, coalesce({_canon('targ')} = p.token0, false) AS fwd
      FROM e JOIN ({_POOLS}) p ON p.pool = e.pool WHERE ain IS NOT NULL AND aout IS NOT NULL)
SELECT {_TRADE_TAIL},
       CASE WHEN fwd THEN token0 ELSE token1 END AS from_token_address,
       CASE WHEN fwd THEN token1 ELSE token0 END AS to_token_address,
       '' AS sender_address, usr AS origin_sender_address,
       {_scale('ain', 'CASE WHEN fwd THEN dec0 ELSE dec1 END')} AS quanlity_in,
       {_scale('aout', 'CASE WHEN fwd THEN dec1 ELSE dec0 END')} AS quanlity_out,
       'Kriya' AS exchange_name, make_timestamp(timestamp_ms * 1000) AS timestamp, d.pool AS pool_address,
       'SUI' AS chain
FROM d
"""

SWAPS_FLOWX_V2_SQL = f"""
WITH e AS (
  SELECT *, {_canon(_prefixed("json_extract_string(parsed_json, '$.coin_x')"))} AS tx,
         {_canon(_prefixed("json_extract_string(parsed_json, '$.coin_y')"))} AS ty,
         json_extract_string(parsed_json, '$.user') AS usr,
         {_raw("json_extract_string(parsed_json, '$.amount_x_in')")} AS xin,
         {_raw("json_extract_string(parsed_json, '$.amount_y_in')")} AS yin,
         {_raw("json_extract_string(parsed_json, '$.amount_x_out')")} AS xout,
         {_raw("json_extract_string(parsed_json, '$.amount_y_out')")} AS yout
  FROM ({_events(f"starts_with(event_type, '{FLOWX}::pair::Swapped')")}) x
  WHERE {_json_ok('parsed_json')}),
d AS (SELECT *, coalesce(CAST(xin AS DECIMAL(38,0)) > 0, false) AS fwd FROM e),
s AS (SELECT *, CASE WHEN fwd THEN tx ELSE ty END AS f, CASE WHEN fwd THEN ty ELSE tx END AS t,
             CASE WHEN fwd THEN xin ELSE yin END AS rin, CASE WHEN fwd THEN yout ELSE xout END AS rout
      FROM d)
SELECT {_TRADE_TAIL}, f AS from_token_address, t AS to_token_address, '' AS sender_address,
       usr AS origin_sender_address,
       {_scale('rin', 'coalesce(a.token_decimals, 9)')} AS quanlity_in,
       {_scale('rout', 'coalesce(b.token_decimals, 9)')} AS quanlity_out,
       'FlowX' AS exchange_name, make_timestamp(timestamp_ms * 1000) AS timestamp, 'FlowX' AS pool_address,
       'SUI' AS chain
FROM s LEFT JOIN ({_TOKEN_DIM}) a ON a.coin = s.f LEFT JOIN ({_TOKEN_DIM}) b ON b.coin = s.t
WHERE rin IS NOT NULL AND rout IS NOT NULL AND f IS NOT NULL AND t IS NOT NULL
"""

RESUME_POINTS_SQL = f"""
SELECT coalesce(max(block), 10000) AS live_from,
       coalesce(max(CASE WHEN block < 31500000 THEN block END), 0) AS backfill_from
FROM ({SWAPS_CETUS_SQL}) s
"""

_NATIVE_FEED = f"""
  SELECT DISTINCT ON (timestamp) timestamp, price, token_symbol FROM price_feeds
  WHERE chain = 'SUI' AND price IS NOT NULL AND {_canon('token_address')} = '0x2::sui::SUI'
  ORDER BY timestamp, id
"""

PRICE_ASOF_STAKE_SQL = f"""
WITH e AS (SELECT * FROM ({_events(f"event_type = '{STAKE_REQUEST}' AND timestamp_ms IS NOT NULL")}) x),
m AS (SELECT e.tx_digest, e.event_seq, e.parsed_json, e.timestamp_ms, f.timestamp AS fts, f.price, f.token_symbol
      FROM e ASOF LEFT JOIN ({_NATIVE_FEED}) f ON e.timestamp_ms >= f.timestamp)
SELECT tx_digest, event_seq,
       {_scale(_raw("CASE WHEN " + _json_ok('parsed_json') + " THEN json_extract_string(parsed_json, '$.amount') END"), '9')} AS amount,
       CASE WHEN fts >= timestamp_ms - 21600000 THEN price ELSE 0.0 END AS price,
       CASE WHEN fts >= timestamp_ms - 21600000 THEN token_symbol ELSE 'N/A' END AS token_symbol,
       {_scale(_raw("CASE WHEN " + _json_ok('parsed_json') + " THEN json_extract_string(parsed_json, '$.amount') END"), '9')}
         * CASE WHEN fts >= timestamp_ms - 21600000 THEN price ELSE 0.0 END AS value
FROM m
"""

_QUOTES = f"SELECT * FROM ({LOAD_QUOTES_SQL}) q"

NEAREST_QUOTE_SQL = f"""
WITH e AS (SELECT tx_digest, event_seq, timestamp_ms
           FROM ({_events(f"event_type = '{STAKE_REQUEST}' AND timestamp_ms IS NOT NULL")}) x),
p AS (SELECT e.*, b.token_address, b.asset_id FROM e, base_tokens b),
before AS (SELECT p.*, q.timestamp_ms AS bt, q.price AS bp FROM p
           ASOF LEFT JOIN ({_QUOTES}) q ON p.asset_id = q.asset_id AND p.timestamp_ms >= q.timestamp_ms),
after AS (SELECT b.*, q.timestamp_ms AS at_, q.price AS ap FROM before b
          ASOF LEFT JOIN ({_QUOTES}) q ON b.asset_id = q.asset_id AND b.timestamp_ms <= q.timestamp_ms)
SELECT tx_digest, event_seq, token_address, asset_id,
       CASE WHEN bt IS NULL THEN at_ WHEN at_ IS NULL THEN bt
            WHEN timestamp_ms - bt <= at_ - timestamp_ms THEN bt ELSE at_ END AS quote_ms,
       coalesce(CASE WHEN bt IS NULL THEN ap WHEN at_ IS NULL THEN bp
            WHEN timestamp_ms - bt <= at_ - timestamp_ms THEN bp ELSE ap END, 0.0) AS price
FROM after
"""

ATTACH_GAS_FEE_SQL = f"""
WITH e AS (SELECT tx_digest, event_seq, timestamp_ms, gas_used, 0 AS k
           FROM ({_events("timestamp_ms IS NOT NULL")}) x),
nq AS (SELECT 0 AS k, timestamp_ms, max(price) AS price FROM ({_QUOTES}) q
       WHERE asset_id IN (SELECT asset_id FROM base_tokens WHERE {_canon('token_address')} = '0x2::sui::SUI')
       GROUP BY 2),
b AS (SELECT e.*, q.timestamp_ms AS bt, q.price AS bp FROM e
      ASOF LEFT JOIN nq q ON e.k = q.k AND e.timestamp_ms >= q.timestamp_ms),
a AS (SELECT b.*, q.timestamp_ms AS at_, q.price AS ap FROM b
      ASOF LEFT JOIN nq q ON b.k = q.k AND b.timestamp_ms <= q.timestamp_ms),
p AS (SELECT *, coalesce(CASE WHEN bt IS NULL THEN ap WHEN at_ IS NULL THEN bp
                  WHEN timestamp_ms - bt <= at_ - timestamp_ms THEN bp ELSE ap END, 0.0) AS native_price FROM a)
SELECT tx_digest, event_seq, {_gas('gas_used')} AS gas_raw, native_price,
       CAST({_gas('gas_used')} AS DOUBLE) / 1e9 * native_price AS fee
FROM p
"""

LEDGER_STAKE_NATIVE_SQL = f"""
WITH e AS (SELECT * FROM ({_events(f"event_type IN ('{STAKE_REQUEST}', '0x3::validator::UnstakingRequestEvent')")}) x
           WHERE {_json_ok('parsed_json')}),
l AS (SELECT *, event_type = '{STAKE_REQUEST}' AS is_add,
             CASE WHEN event_type = '{STAKE_REQUEST}' THEN {_raw("json_extract_string(parsed_json, '$.amount')")}
                  ELSE CAST(CAST({_raw("json_extract_string(parsed_json, '$.principal_amount')")} AS DECIMAL(38,0))
                       + CAST({_raw("json_extract_string(parsed_json, '$.reward_amount')")} AS DECIMAL(38,0)) AS VARCHAR)
             END AS raw FROM e),
m AS (SELECT l.*, f.timestamp AS fts, f.price AS fp FROM l ASOF LEFT JOIN ({_NATIVE_FEED}) f
      ON l.timestamp_ms >= f.timestamp)
SELECT tx_digest AS tx_hash, CAST(event_seq AS INTEGER) AS log_index, sender AS owner,
       json_extract_string(parsed_json, '$.validator_address') AS position,
       CASE WHEN is_add THEN 'Add' ELSE 'Remove' END AS action, 'Stake' AS input_type,
       CASE WHEN is_add THEN '0x2::sui::SUI' ELSE '' END AS token_input,
       CASE WHEN is_add THEN {_scale("coalesce(raw, '0')", '9')} ELSE 0.0 END AS token_input_quality,
       CASE WHEN is_add AND fts >= timestamp_ms - 21600000 THEN fp ELSE 0.0 END AS token_input_price,
       CASE WHEN is_add THEN '' ELSE '0x2::sui::SUI' END AS token_output,
       CASE WHEN is_add THEN 0.0 ELSE {_scale("coalesce(raw, '0')", '9')} END AS token_output_quality,
       CASE WHEN NOT is_add AND fts >= timestamp_ms - 21600000 THEN fp ELSE 0.0 END AS token_output_price,
       checkpoint AS block, 'Native Staking' AS protocol
FROM m
"""

ROUTE_EVENTS_SQL = f"""
SELECT DISTINCT id.txDigest AS tx_digest, {_int('id.eventSeq')} AS event_seq, h.handler FROM chain_events e
JOIN (VALUES ('cetus', '{CETUS}::pool::SwapEvent'),
             ('turbos', '0x91bfbc386a41afcfd9b2533058d7e915a1d3829089cc268ff4333d54d6339ca1::pool::SwapEvent'),
             ('kriya', '{KRIYA}::spot_dex::SwapEvent'), ('flowx_v2', '{FLOWX}::pair::Swapped'),
             ('flowx_v3', '0x25929e7f29e0a30eb4e692952ba1b5b65a3a4d65ab5f2a32e1ba3edcb587f26d::pool::Swap'),
             ('aftermath_router', '0xdc15721baa82ba64822d585a7349a1508f76d94ae80e899b06e48369c257750e::swap_cap::SwapCompletedEvent'),
             ('aftermath_pool', '{AFTERMATH_POOLS}::events::SwapEvent'),
             ('suiswap', '0x361dd589b98e8fcda9a7ee53b85efabef3569d00416640d2faa516e3801d7ffc::pool::SwapTokenEvent'),
             ('bluemove', '0xb24b6789e088b876afabca733bed2299fbc9e2d6369be4d1acfa17d8145454d9::swap::Swap_Event'))
  h(handler, topic) ON starts_with(e.type, h.topic)
"""

REJECTED_EVENTS_SQL = f"""
WITH e AS (SELECT * FROM ({_events(f"""
    starts_with(event_type, '{CETUS}::pool::SwapEvent')
 OR starts_with(event_type, '0x91bfbc386a41afcfd9b2533058d7e915a1d3829089cc268ff4333d54d6339ca1::pool::SwapEvent')
 OR starts_with(event_type, '{KRIYA}::spot_dex::SwapEvent')
 OR starts_with(event_type, '{NAVI}::lending::DepositEvent')
 OR starts_with(event_type, '{NAVI}::lending::BorrowEvent')""")}) x),
types AS (SELECT DISTINCT id.txDigest AS tx, type FROM chain_events),
r AS (SELECT tx_digest, event_seq, event_type,
  CASE WHEN NOT {_json_ok('parsed_json')} THEN 'bad_payload'
       WHEN starts_with(event_type, '{KRIYA}::spot_dex::SwapEvent')
            AND coalesce(json_extract_string(parsed_json, '$.pool_id') NOT IN (SELECT pool FROM pools WHERE pool IS NOT NULL), true)
            THEN 'unknown_pool'
       WHEN (starts_with(event_type, '{CETUS}::pool::SwapEvent')
             OR starts_with(event_type, '0x91bfbc386a41afcfd9b2533058d7e915a1d3829089cc268ff4333d54d6339ca1::pool::SwapEvent'))
            AND coalesce(json_extract_string(parsed_json, '$.pool') NOT IN (SELECT pool FROM pools WHERE pool IS NOT NULL), true)
            THEN 'unknown_pool'
       WHEN starts_with(event_type, '{NAVI}::lending::DepositEvent') AND NOT EXISTS (
            SELECT 1 FROM types t WHERE t.tx = e.tx_digest AND t.type = '{NAVI}::pool::PoolDeposit') THEN 'missing_sibling'
       WHEN starts_with(event_type, '{NAVI}::lending::BorrowEvent') AND NOT EXISTS (
            SELECT 1 FROM types t WHERE t.tx = e.tx_digest AND t.type = '{NAVI}::pool::PoolWithdraw') THEN 'missing_sibling'
  END AS reason FROM e)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_PRICE_AT_AS_OF = f"""
  SELECT DISTINCT ON (coin) coin, price FROM (
    SELECT {_canon('token_address')} AS coin, * FROM price_feeds
    WHERE chain = 'SUI' AND price IS NOT NULL
      AND timestamp BETWEEN epoch_ms(TIMESTAMP '2024-05-31 00:00:00') - 21600000
                        AND epoch_ms(TIMESTAMP '2024-05-31 00:00:00')) f
  ORDER BY coin, timestamp DESC, id
"""

POSITIONS_CLMM_SQL = f"""
WITH p AS (
  SELECT c.*, s.token0, s.token1, s.token0_decimal AS da, s.token1_decimal AS db,
         TRY_CAST(s.sqrt_price AS DOUBLE) / pow(2.0, 64) AS q, s.tick AS ptick,
         TRY_CAST(c.liquidity AS DOUBLE) AS L,
         pow(1.0001, c.tick_lower / 2) AS lo, pow(1.0001, c.tick_upper / 2) AS hi
  FROM (SELECT DISTINCT ON (position) * FROM clmm_positions) c
  JOIN (SELECT DISTINCT ON (pool) pool, {_canon('token0')} AS token0, {_canon('token1')} AS token1,
               token0_decimal, token1_decimal, sqrt_price, tick FROM pools) s ON s.pool = c.pool),
v AS (SELECT *, least(greatest(q, lo), hi) AS s FROM p),
a AS (SELECT *, floor(L * (1.0 / s - 1.0 / hi)) / pow(10.0, da) AS amount_a,
             floor(L * (s - lo)) / pow(10.0, db) AS amount_b FROM v)
SELECT owner, position, a.pool, amount_a, amount_b,
       pow(1.0001, tick_lower) * pow(10.0, da - db) AS lower_price,
       pow(1.0001, tick_upper) * pow(10.0, da - db) AS upper_price,
       q * q * pow(10.0, da - db) AS current_price,
       tick_lower <= ptick AND ptick <= tick_upper AS in_range,
       {_scale(f"coalesce({_raw('fee_owed_a')}, '0')", 'da')} AS fee_a,
       {_scale(f"coalesce({_raw('fee_owed_b')}, '0')", 'db')} AS fee_b,
       amount_a * coalesce(pa.price, 0.0) + amount_b * coalesce(pb.price, 0.0) AS value,
       CASE WHEN is_staked THEN 'Farming' ELSE '' END AS tag
FROM a LEFT JOIN ({_PRICE_AT_AS_OF}) pa ON pa.coin = a.token0
       LEFT JOIN ({_PRICE_AT_AS_OF}) pb ON pb.coin = a.token1
"""

WALLET_NET_WORTH_SQL = f"""
WITH h AS (SELECT owner, sum(quote) AS hu, count(*) AS n FROM ({TOKEN_HOLDINGS_SQL}) x GROUP BY 1),
p AS (SELECT owner, sum(value) AS pu, count(*) AS n FROM ({POSITIONS_CLMM_SQL}) y GROUP BY 1)
SELECT coalesce(h.owner, p.owner) AS owner, coalesce(hu, 0.0) AS holdings_usd, coalesce(pu, 0.0) AS positions_usd,
       coalesce(hu, 0.0) + coalesce(pu, 0.0) AS total_usd, coalesce(h.n, 0) AS n_objects,
       coalesce(p.n, 0) AS n_positions
FROM h FULL OUTER JOIN p ON h.owner = p.owner
"""

APPROX_DAILY_ACTIVE_SENDERS_SQL = """
SELECT dateKey AS day, count(DISTINCT sender) AS distinct_senders, count(*) AS n_rows FROM chain_events GROUP BY 1
"""

ORACLES = {
    "validate_records": VALIDATE_RECORDS_SQL,
    "chain_archive_backfill": CHAIN_ARCHIVE_BACKFILL_SQL,
    "compact_archive": COMPACT_ARCHIVE_SQL,
    "daily_chain_activity": DAILY_CHAIN_ACTIVITY_SQL,
    "flatten_events": FLATTEN_EVENTS_SQL,
    "build_event_index": BUILD_EVENT_INDEX_SQL,
    "checkpoint_transactions": CHECKPOINT_TRANSACTIONS_SQL,
    "event_type_counts": EVENT_TYPE_COUNTS_SQL,
    "extract_events": EXTRACT_EVENTS_SQL,
    "filter_txs_by_object": FILTER_TXS_BY_OBJECT_SQL,
    "assign_day_partitions": ASSIGN_DAY_PARTITIONS_SQL,
    "checkpoint_range": CHECKPOINT_RANGE_SQL,
    "export_events_day": EXPORT_EVENTS_DAY_SQL,
    "missing_checkpoints": MISSING_CHECKPOINTS_SQL,
    "ingest_lag": INGEST_LAG_SQL,
    "ingest_backlog": INGEST_BACKLOG_SQL,
    "load_quotes": LOAD_QUOTES_SQL,
    "canonicalize_tokens": CANONICALIZE_TOKENS_SQL,
    "scale_amounts": SCALE_AMOUNTS_SQL,
    "discover_tokens": DISCOVER_TOKENS_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "token_detail": TOKEN_DETAIL_SQL,
    "token_holdings": TOKEN_HOLDINGS_SQL,
    "top_tokens": TOP_TOKENS_SQL,
    "top_yields": TOP_YIELDS_SQL,
    "read_table": READ_TABLE_SQL,
    "attach_sibling_event": ATTACH_SIBLING_EVENT_SQL,
    "swaps_cetus": SWAPS_CETUS_SQL,
    "swaps_kriya": SWAPS_KRIYA_SQL,
    "swaps_flowx_v2": SWAPS_FLOWX_V2_SQL,
    "resume_points": RESUME_POINTS_SQL,
    "price_asof_stake": PRICE_ASOF_STAKE_SQL,
    "nearest_quote": NEAREST_QUOTE_SQL,
    "attach_gas_fee": ATTACH_GAS_FEE_SQL,
    "ledger_stake_native": LEDGER_STAKE_NATIVE_SQL,
    "route_events": ROUTE_EVENTS_SQL,
    "rejected_events": REJECTED_EVENTS_SQL,
    "positions_clmm": POSITIONS_CLMM_SQL,
    "wallet_net_worth": WALLET_NET_WORTH_SQL,
}
