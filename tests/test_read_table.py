"""A table page equals filtering, sorting and slicing the rows by hand."""

from chainlake.operators.serving import read_table

ROWS = [("p1", "A", "xa", 3.0), ("p2", "A", "yb", None), ("p3", "B", "za", 3.0), ("p4", "A", "aa", 1.0),
        ("p5", "C", "ab", 2.0), ("p6", "A", None, 5.0), ("p7", "B", "ba", None), ("p8", "A", "ca", 3.0),
        ("p8", "A", "ca", 3.0)]


def brute(rows, offset, limit):
    kept = [r for r in rows if r[1] in ("A", "B") and r[2] is not None and "a" in r[2]]

    def key(r):
        # fee descending with nulls last, then every column ascending with nulls first
        return (r[3] is None, -(r[3] or 0.0), r[0], r[1], r[2] is not None, r[2] or "")
    return sorted(kept, key=key)[offset:offset + limit]


def test_pages_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "pool string, dex string, token string, fee double")
    for offset, limit in [(0, 10), (0, 2), (2, 3), (5, 10), (9, 4)]:
        page = read_table(df, within={"dex": ["A", "B"]}, contains={"token": "a"}, order=["fee desc"],
                          limit=limit, offset=offset)
        assert [tuple(r) for r in page.collect()] == brute(ROWS, offset, limit)


def test_projection_and_equality(spark):
    df = spark.createDataFrame(ROWS, "pool string, dex string, token string, fee double")
    page = read_table(df, equals={"dex": "A"}, columns=["pool", "fee"], order=["pool desc"])
    assert [tuple(r) for r in page.collect()] == [("p8", 3.0), ("p8", 3.0), ("p6", 5.0), ("p4", 1.0),
                                                 ("p2", None), ("p1", 3.0)]
