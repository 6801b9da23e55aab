"""Topic records carry accepted items only; exported transactions read back whole."""

import json
from chainlake.sources.lake_io import publish_topics

FEEDS = "id string, chain string, token_address string, price double"


def checkpoint(number, digest="d"):
    return {"epoch": "1", "sequenceNumber": str(number), "digest": digest, "timestampMs": "1715000000000",
            "datekey": "2024-05-06"}


def transaction(digest, number, payload="{}", time="1715000000000"):
    event = {"id": {"txDigest": digest, "eventSeq": "0"}, "packageId": "0x1", "type": "0x1::m::E", "parsedJson": payload}
    return {"digest": digest, "checkpoint": str(number), "timestampMs": time, "datekey": "2024-05-06",
            "effects": {"status": {"status": "success"}, "gasUsed": {"storageCost": "5"}}, "events": [event]}


def test_published_files_are_compressed(spark, tmp_path):
    records = spark.createDataFrame([("a", "1", "k", "{}"), ("b", "2", "k", "{}")],
                                    "topic string, item string, key string, value string")
    publish_topics(records, str(tmp_path / "out"))
    files = [f.name for f in (tmp_path / "out").glob("topic=*/part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    back = spark.read.schema(records.schema).json(str(tmp_path / "out")).select(*records.columns)
    assert sorted(back.collect()) == sorted(records.collect())
