"""Explicit schemas of the landed records; no job infers a schema."""

from __future__ import annotations

CHECKPOINT_DDL = (
    "epoch string, sequenceNumber string, digest string, timestampMs string, previousDigest string, "
    "networkTotalTransactions string, epochRollingGasCostSummary map<string,string>, "
    "transactions array<string>, checkpointCommitments array<string>, validatorSignature string")

TRANSACTION_DDL = (
    "digest string, timestampMs string, checkpoint string, "
    "transaction struct<data:string, txSignatures:string>, "
    "effects struct<messageVersion:string, status:struct<status:string>, executedEpoch:string, "
    "transactionDigest:string, gasUsed:map<string,string>, gasObject:string, eventsDigest:string, "
    "dependencies:array<string>>, "
    "events array<struct<id:struct<txDigest:string, eventSeq:string>, packageId:string, "
    "transactionModule:string, sender:string, type:string, parsedJson:string, bcs:string, "
    "timestampMs:string>>, "
    "objectChanges array<struct<type:string, sender:string, owner:string, objectType:string, "
    "objectId:string, version:string, previousVersion:string, digest:string>>, "
    "balanceChanges array<struct<owner:string, coinType:string, amount:string>>")

# The same records with their nested columns left as they came.
UNPARSED_TRANSACTION_DDL = (
    "digest string, timestampMs string, checkpoint string, transaction variant, effects variant, "
    "events variant, objectChanges variant, balanceChanges variant")

EVENT_DDL = (
    "id struct<txDigest:string, eventSeq:string>, packageId string, transactionModule string, "
    "sender string, type string, parsedJson string, bcs string, timestampMs string, checkpoint string, "
    "gasUsed map<string,string>, dateKey string")

EVENT_INDEX_DDL = (
    "date_key string, checkpoint_digest string, checkpoint_seq bigint, tx_digest string, "
    "event_seq bigint, package_id string, event_type string")

RAW_TRADE_DDL = (
    "block bigint, tx_hash string, from_token_address string, to_token_address string, "
    "sender_address string, origin_sender_address string, quanlity_in string, quanlity_out string, "
    "log_index int, exchange_name string, timestamp_ms bigint, pool_address string, amount_usd double, "
    "chain string, fee double, native_price double")

TRADE_DDL = (
    "id string, block bigint, tx_hash string, from_token_address string, to_token_address string, "
    "sender_address string, origin_sender_address string, quanlity_in double, quanlity_out double, "
    "log_index int, exchange_name string, timestamp timestamp, pool_address string, amount_usd double, "
    "chain string, fee double, native_price double")

EVENT_EXPORT_DDL = (
    "digest string, id string, packageId string, transactionModule string, sender string, type string, "
    "parsedJson string, timestampMs string, dateKey string, checkpoint string, gasUsed string")
