"""Importers match columns by name; upserts keep columns that later updates lack;
archived days are replaced whole."""

import pytest

from chainlake.plans import jobs
from chainlake.sources import lake_io
from chainlake.sources.lake_io import upsert_partitioned
from tests.conftest import data_dir


def test_an_added_column_survives_later_upserts(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([("a", "2024-05-01"), ("b", "2024-05-02")], "id string, day string") \
        .write.partitionBy("day").parquet(path)
    upsert_partitioned(spark, path, spark.createDataFrame([("c", 5, "2024-05-01")], "id string, extra int, day string"),
                       ["id"], "day")
    last = upsert_partitioned(spark, path, spark.createDataFrame([("d", "2024-05-02")], "id string, day string"),
                              ["id"], "day")
    assert {r.id: r.extra for r in last.collect()} == {"a": None, "b": None, "c": 5, "d": None}


def test_an_upsert_shows_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "table"), "id string, value int, day string"

    def upsert(*rows):
        return upsert_partitioned(spark, path, spark.createDataFrame(rows, schema), ["id"], "day")

    def stored():
        return {r.id: (r.value, r.day) for r in lake_io.read_versioned(spark, path, "day").collect()}

    first = {"a": (1, "d1"), "b": (1, "d2"), "c": (1, "d3"), "n": (1, None), "m": (1, None)}
    spark.createDataFrame([(k, *v) for k, v in first.items()], schema).write.partitionBy("day").parquet(path)
    assert stored() == first

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(lake_io, "_commit", killed)
        with pytest.raises(KeyboardInterrupt):
            upsert(("a", 2, "d1"), ("b", 2, "d2"))
    # Both days are written, yet none of them shows.
    assert len(list((tmp_path / "table/_versions/version=1").glob("day=*"))) == 2 and stored() == first

    upsert(("a", 3, "d1"), ("x", 3, "d2"))
    for _ in range(2):
        upsert(("a", 4, "d1"), ("n", 4, None))
    assert stored() == {"a": (4, "d1"), "b": (1, "d2"), "x": (3, "d2"), "c": (1, "d3"), "n": (4, None), "m": (1, None)}
    # A day that no update touched is never written again.
    assert not list((tmp_path / "table/_versions").glob("version=*/day=d3"))


def test_appends_open_only_files_that_can_hold_their_keys(spark, tmp_path):
    path, schema = str(tmp_path / "a table"), "tx string, n int, block long"

    def append(*rows, near="block"):
        return lake_io.append_new(spark, path, spark.createDataFrame(rows, schema), ["tx", "n"], near)

    spark.createDataFrame([("a", 0, 10), ("b", None, 20)], schema).coalesce(1).write.parquet(path)
    append(("old", 0, 500_000), ("old", 1, 500_001))
    far = [f for f in (tmp_path / "a table").glob("*.parquet") if b"old" in f.read_bytes()]
    kept = {f: f.read_bytes() for f in far}
    append(("c", 0, 900_000))
    for file in far:
        file.write_bytes(b"not to be opened")
    append(("a", 0, 10), ("b", None, 20), ("c", 0, 900_000), ("a", 1, 10), ("d", 0, 950_000))
    for file, content in kept.items():
        file.write_bytes(content)
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    want = [("a", 0), ("a", 1), ("b", None), ("c", 0), ("d", 0), ("old", 0), ("old", 1)]
    # Rows without a block are compared with all files, as is everything without a hint.
    for rows, near in (([("old", 1, None), ("a", 0, 10)], "block"), ([("old", 0, 7), ("d", 0, 7)], None)):
        assert sorted(((r.tx, r.n) for r in append(*rows, near=near).collect()), key=str) == sorted(want, key=str)


def test_rerun_of_the_archiver_replaces_its_days(spark, tmp_path):
    root = data_dir("sf0.001")
    paths = jobs.archive_chain(spark, root, str(tmp_path))
    first = lake_io.read_transactions_archive(spark, paths["transactions"]).count()
    jobs.archive_chain(spark, root, str(tmp_path))
    assert lake_io.read_transactions_archive(spark, paths["transactions"]).count() == first > 0


def test_unparsed_transactions_hold_what_the_typed_ones_do(spark, tmp_path):
    paths = jobs.archive_chain(spark, data_dir("sf0.001"), str(tmp_path))
    day = next((tmp_path / paths["transactions"]).glob("datekey=*"))
    (day / "more.json").write_text('{"digest": "new", "effects": {"status": {"status": "success"}, "added": [7]}}\n{"digest": "cut')
    fields = ("digest", "timestampMs", "effects.status.status", "effects.gasUsed.storageCost", "transaction.data", "events[0].type")
    typed = lake_io.read_transactions_archive(spark, paths["transactions"]).selectExpr(*(
        f"get(events, 0).type as f{i}" if f.startswith("events") else f"{f} as f{i}" for i, f in enumerate(fields)), "_corrupt_record")
    raw = lake_io.read_transactions_archive(spark, paths["transactions"], parsed=False)
    taken = raw.selectExpr(*(
        f"variant_get({f.split('.')[0].split('[')[0]}, '${f[len(f.split('.')[0].split('[')[0]):]}', 'string') as f{i}" if "." in f
        else f"{f} as f{i}" for i, f in enumerate(fields)), "_corrupt_record")
    assert typed.exceptAll(taken).count() == taken.exceptAll(typed).count() == 0 < typed.count()
    assert len([r for r in taken.collect() if r._corrupt_record]) == 1
    assert raw.where("digest = 'new'").selectExpr("variant_get(effects, '$.added[0]', 'int')").first()[0] == 7
