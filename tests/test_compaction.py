"""Late archive files reach the compacted copy without opening the files it covers."""

import os

import pytest

from chainlake.sources import lake_io
from chainlake.sources.compaction import compact_new_files, read_compacted

DDL = "digest string, checkpoint string"
SPAN = ("2024-05-01", "2024-05-04")


@pytest.fixture
def archive(spark, tmp_path):
    src, dst = str(tmp_path / "archive"), str(tmp_path / "copy")

    def add(*rows):
        lake_io.add_to_archive(spark.createDataFrame(rows, f"{DDL}, datekey string").selectExpr(
            "digest", "checkpoint", "cast(datekey as date) datekey"), src, "digest")

    def compact():
        return sorted((r.digest, r.checkpoint, str(r.datekey)) for r in compact_new_files(
            spark, src, dst, DDL, ["digest"], *SPAN).collect())

    return add, compact, tmp_path


def test_late_files_are_added_and_covered_ones_stay_closed(spark, archive):
    add, compact, folder = archive
    first = [("a", "1", "2024-05-01"), ("b", "2", "2024-05-02"), ("far", "9", "2024-06-01")]
    add(*first)
    assert compact() == first[:2]
    covered = list((folder / "archive").glob("datekey=*/*.gz"))
    kept = {f: (f.read_bytes(), f.stat()) for f in covered}
    late = [("c", "3", "2024-05-02"), ("d", "4", "2024-05-03")]
    add(*late, ("b", "2", "2024-05-02"))
    for file, (_, seen) in kept.items():
        file.write_bytes(b"not to be opened")
        os.utime(file, ns=(seen.st_atime_ns, seen.st_mtime_ns))
    want = sorted(first[:2] + late)
    assert compact() == compact() == want
    # The second of these runs found nothing to do.
    assert len(list((folder / "copy").glob("version=*"))) == 2
    assert read_compacted(spark, str(folder / "copy")).count() == 4


def test_a_day_whose_files_were_replaced_is_built_anew(spark, archive):
    add, compact, folder = archive
    add(("a", "1", "2024-05-01"), ("b", "2", "2024-05-02"))
    compact()
    again = spark.createDataFrame([("x", "7", "2024-05-01")], f"{DDL}, datekey string")
    lake_io.write_archive(again, str(folder / "archive"))
    assert compact() == [("b", "2", "2024-05-02"), ("x", "7", "2024-05-01")]
    add(("y", "8", "2024-05-01"))
    assert compact() == [("b", "2", "2024-05-02"), ("x", "7", "2024-05-01"), ("y", "8", "2024-05-01")]


def test_an_unfinished_run_does_not_show(spark, archive, monkeypatch):
    add, compact, folder = archive
    add(("a", "1", "2024-05-01"))
    compact()
    add(("b", "2", "2024-05-01"))
    with monkeypatch.context() as patch:
        def killed(*_, **__):
            raise KeyboardInterrupt
        patch.setattr(type(spark), "createDataFrame", killed)
        with pytest.raises(KeyboardInterrupt):
            compact()
    assert (folder / "copy/version=2").exists()
    assert [r.digest for r in read_compacted(spark, str(folder / "copy")).collect()] == ["a"]
    assert [r[0] for r in compact()] == ["a", "b"]


def test_an_archive_without_days_in_range_gives_no_rows(archive):
    add, compact, _ = archive
    add(("far", "9", "2024-06-01"))
    assert compact() == []
