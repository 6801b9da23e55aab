"""Concentration, retention and recovery equal plain Python over the same rows."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from chainlake.operators.audit import retry_unfinished
from chainlake.sources.schemas import CHECKPOINT_DDL


def concentration(balances):
    b, held = sorted(balances), sum(balances)
    n, top, total, need = len(b), sum(sorted(balances)[-10:]), 0, 0
    for need, value in enumerate(reversed(b), 1):
        total += value
        if 2 * total > held:
            break
    gini = sum((2 * i - n - 1) * x for i, x in enumerate(b, 1)) / (n * held)
    return n, held, top / held, gini, need


def test_retries_name_the_first_reason(spark):
    def landed(number, listed, digest="d"):
        return {"epoch": "1", "sequenceNumber": str(number), "digest": digest, "timestampMs": "5", "transactions": listed}

    checkpoints = spark.createDataFrame([landed(1, ["a", "b", "a"]), landed(1, ["a", "b"]), landed(2, ["c"], ""), landed(3, ["d"]),
                                         landed(4, ["e", "f"]), landed(5, [])], CHECKPOINT_DDL)
    transactions = spark.createDataFrame([("a", "1", "5"), ("b", "1", "5"), ("b", "1", "5"), ("c", "2", "5"), ("d", "3", None),
                                          ("e", "4", "5"), ("f", "9", "5")], "digest string, checkpoint string, timestampMs string")
    status = [(f"s{n}", "SUI", n, 3, 0, "2024-05-01 00:00:00") for n in range(1, 7)]
    status += [("back", "SUI", 1, 0, 1, "2024-05-01 00:00:00"), ("busy", "SUI", 1, 1, 0, "2024-05-01 05:00:00"),
               ("stale", "SUI", 4, 1, 0, "2024-05-01 03:00:00"), ("done", "SUI", 5, 2, 0, "2024-05-01 00:00:00"),
               ("other", "ETH", 1, 3, 0, "2024-05-01 00:00:00")]
    blocks = spark.createDataFrame(status, "id string, chain string, block_number long, status int, type int, at string") \
        .selectExpr("*", "cast(at as timestamp) updated_at")
    got = {r.id: (r.new_status, r.reason, r.n_transactions) for r in retry_unfinished(blocks, checkpoints, transactions).collect()}
    assert got == {"s1": (2, None, 2), "back": (2, None, 2), "s2": (3, "invalid_checkpoint", 0), "s3": (3, "invalid_transaction", 1),
                   "s4": (3, "missing_transaction", 2), "stale": (3, "missing_transaction", 2), "s5": (2, None, 0),
                   "s6": (3, "no_checkpoint", 0)}
