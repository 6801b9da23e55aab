"""Mixing sources: targets, repeats and reading times against plain Python."""

import math

import pytest

from chainlake.llm.mixing import document_mix, mix_sources, training_order

KNOTS = "source string, at double, weight double"


def words(n: int) -> str:
    return " ".join(["w"] * n)


@pytest.fixture(scope="module")
def docs(spark):
    # One source holds most documents; the target column's name clashes with the result's.
    rows = [(i, words(1 + i % 7), "big", 0.5) for i in range(300)]
    rows += [(1000 + i, words(4), "small", 0.5) for i in range(3)]
    rows += [(2000, None, "small", 0.5), (2001, " \t\n", None, 0.5), (2002, words(50), None, 0.5), (2003, "x", "off", 0.5),
             (3, words(4), "big", 0.5), (None, "no id", "big", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(4)


def test_sources_reach_their_targets_and_no_more_than_three_readings(spark, docs):
    schedules = spark.createDataFrame(
        [("big", 0.0, 1.0), ("big", 1.0, 1.0), ("small", 0.0, 0.0), ("small", 1.0, 2.0), (None, 0.0, 2.0), (None, 1.0, 0.0)],
        KNOTS)
    rows = mix_sources(docs, schedules).collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    sizes = {r.source: r.source_size for r in rows}
    # Small sources stop at three times their size and the big one takes the rest.
    want = {"small": 3 * 12, None: 3 * 50, "off": 0.0}
    want["big"] = total - sum(want.values())
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert size == sum(r.size for r in own)
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == round(want[source])
        assert all(r.taken <= 3 * r.size and r.taken == sum(x["words"] for x in r.readings) for r in own)
    assert rows == mix_sources(docs.repartition(2), schedules).collect()


def test_weights_over_time_set_the_reading_times(spark, docs):
    rising = spark.createDataFrame([("big", 0.0, 0.0), ("big", 0.5, 0.0), ("big", 1.0, 3.0), ("off", 0.0, 1.0)], KNOTS)
    mixed = mix_sources(docs.where("source = 'big'"), rising)
    order = training_order(mixed).collect()
    demand, target = 0, mixed.first().target
    for r in order:
        # Demand grows with the square of the time since the source set in.
        assert r.at == pytest.approx(0.5 + 0.5 * math.sqrt(demand / target))
        demand += r.words
    assert [r.at for r in order] == sorted(r.at for r in order)


def test_no_documents_and_no_words(spark, docs, tmp_path):
    docs.where("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_mix(spark, str(tmp_path)).count() == 0
    knots = spark.createDataFrame([("small", 0.0, 1.0), ("small", 1.0, 1.0)], KNOTS)
    assert [r.taken for r in mix_sources(docs.where("text is null"), knots).collect()] == [0]


def test_registered_weights_repeat_by_source_order(spark, tmp_path):
    spark.createDataFrame([(i, words(10), s) for i, s in enumerate(["d", "a", "c", None, "b"] * 20)],
                          "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    targets = {r.source: r.target for r in document_mix(spark, str(tmp_path)).collect()}
    assert targets == {s: pytest.approx(1000 * w / 9) for s, w in zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])}
