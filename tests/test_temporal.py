"""As-of joins against brute force on small generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlake.operators.temporal import backward_asof, nearest_asof

times = st.integers(min_value=0, max_value=40)


def brute_nearest(probes, quotes):
    out = {}
    for pid, key, t in probes:
        cand = [(qt, p) for k, qt, p in quotes if k == key]
        if t is None or not cand:
            out[pid] = None
            continue
        best = min(cand, key=lambda c: (abs(c[0] - t), c[0]))
        out[pid] = best[0]
    return out


def brute_backward(probes, feed, tol):
    out = {}
    for pid, key, t in probes:
        cand = [(ft, fid) for k, ft, fid in feed if k == key and t is not None and t - tol <= ft <= t]
        if not cand:
            out[pid] = None
            continue
        latest = max(c[0] for c in cand)
        out[pid] = min(fid for ft, fid in cand if ft == latest)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(quote_times=st.lists(st.tuples(st.sampled_from([1, 2]), times), max_size=12, unique=True),
       probe_times=st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.one_of(st.none(), times)),
                            min_size=1, max_size=15))
def test_nearest_matches_brute_force(spark, quote_times, probe_times):
    quotes = [(k, t, float(t)) for k, t in quote_times]
    probes = [(i, k, t) for i, (k, t) in enumerate(probe_times)]
    q = spark.createDataFrame(quotes, "k int, t bigint, p double")
    left = spark.createDataFrame(probes, "pid int, key int, t bigint")
    got = nearest_asof(left, q, left_key="key", left_time="t", right_key="k", right_time="t",
                       carry=["p"], bucket_ms=7).select("pid", "_match_t").collect()
    assert {r.pid: r._match_t for r in got} == brute_nearest(probes, quotes)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed_rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), times, st.integers(0, 5)), max_size=14),
       probe_times=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), times)),
                            min_size=1, max_size=15))
def test_backward_matches_brute_force(spark, feed_rows, probe_times):
    feed = [(k, t, f"id{fid}") for k, t, fid in feed_rows]
    probes = [(i, k, t) for i, (k, t) in enumerate(probe_times)]
    f = spark.createDataFrame(feed, "k string, ts bigint, fid string") if feed else \
        spark.createDataFrame([], "k string, ts bigint, fid string")
    left = spark.createDataFrame(probes, "pid int, key string, t bigint")
    got = backward_asof(left, f, left_key="key", left_time="t", right_key="k", right_time="ts",
                        carry=["fid"], tolerance_ms=6, tie_break="fid", bucket_ms=4) \
        .select("pid", "fid").collect()
    assert {r.pid: r.fid for r in got} == brute_backward(probes, feed, 6)
