"""User handlers: any number of rows per event, the same live and over a range."""

import json

from pyspark.sql import functions as F

from chainlake.operators.indexer import IndexerSpec, run_indexer
from chainlake.sources.schemas import EVENT_DDL
from chainlake.streaming import jobs as sj


class Moves:
    """One row for each move of a made-up game."""

    def eval(self, payload: str):
        for i, move in enumerate(json.loads(payload).get("moves", [])):
            yield i, move


def played(tx, checkpoint, moves, kind="0x7::arena::Played<0x2::sui::SUI>"):
    return {"id": {"txDigest": tx, "eventSeq": "0"}, "type": kind, "checkpoint": str(checkpoint), "sender": "0x5",
            "parsedJson": moves if isinstance(moves, str) else json.dumps({"player": tx, "moves": moves}), "gasUsed": {}}


def test_a_handler_gives_no_row_one_or_many_live_and_in_batch(spark, tmp_path):
    spec = IndexerSpec("moves", prefixes=("0x7::arena::Played",), payload_ddl="player string",
                       columns={"player": lambda p: p["player"]},
                       table=F.udtf(Moves, returnType="turn int, move string", useArrow=True))
    deliveries = [[played("none", 5, []), played("one", 6, ["a"]), played("old", 1, ["x"])],
                  [played("three", 7, ["b", "c", "b"]), played("one", 6, ["a"]), played("other", 7, ["z"], "0x7::arena::Left")],
                  [played("one", 6, ["a"]), played("bad", 8, "{not json")]]
    want = [("one", "one", 0, "a"), ("three", "three", 0, "b"), ("three", "three", 1, "c"), ("three", "three", 2, "b")]

    def rows(df):
        return sorted(tuple(r) for r in df.select("tx_digest", "player", "turn", "move").collect())

    for events in deliveries:
        spark.createDataFrame(events, EVENT_DDL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/chain_events.parquet")
        live = sj.stream_indexer(spark, str(tmp_path), f"{tmp_path}/out", spec, after=1)
    assert rows(live) == rows(run_indexer(spark.read.parquet(f"{tmp_path}/chain_events.parquet"), spec, lo=1)) == want


def test_a_handler_of_transactions_runs_over_a_range(spark):
    from chainlake.sources.schemas import TRANSACTION_DDL
    made = [{"digest": f"t{n}", "checkpoint": str(n), "events": [], "balanceChanges": [{"owner": "o", "coinType": "c", "amount": "-3"}] * n,
             "objectChanges": [{"objectType": "0x2::coin::Coin<0x2::sui::SUI>" if n % 2 else "0x9::a::B"}]} for n in range(1, 8)]
    table = spark.createDataFrame(made + made[:1], f"{TRANSACTION_DDL}, datekey string")
    spec = IndexerSpec("changes", object_types=("0x2::coin::Coin",), columns={"n": lambda t: F.size(t["balanceChanges"])})
    assert sorted(tuple(r) for r in run_indexer(table, spec, 0, 7).select("digest", "checkpoint", "n").collect()) == [
        ("t1", 1, 1), ("t3", 3, 3), ("t5", 5, 5)]
