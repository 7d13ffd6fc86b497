"""Enrichment on small hand-built windows, checked against the worked example and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from astrolabe.operators import enrich as E
from astrolabe.operators import ranges as R

T0 = dt.datetime(2031, 5, 3, 0, 0, 0)


def ts(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


def sample_rows():
    # Made-up samples: x is 1, 2, 4, 9 at 0..3 s plus 100 at 4 s (outside the window); y is 2, 2, 1, 5 at 0.5..3.5 s.
    rows = [(1, ts(t), 0, 11, None, float(v), None, ts(t + 10), "f") for t, v in zip([0, 1, 2, 3, 4], [1, 2, 4, 9, 100])]
    rows += [(2, ts(t), 0, 11, None, float(v), None, ts(t + 10), "f") for t, v in zip([0.5, 1.5, 2.5, 3.5], [2, 2, 1, 5])]
    rows += [(3, ts(t), 0, 11, None, float(v), None, ts(t + 10), "f") for t, v in zip([0.2, 1.2, 2.2], [2, 2, 1])]
    # a correction of pid 1 at 1 s stored earlier than the current row: the later storage wins
    rows += [(1, ts(1), 0, 11, None, 50.0, None, ts(5), "f")]
    return rows


SAMPLE_SCHEMA = ("pid bigint, ts timestamp, validity int, type int, v_long bigint, v_double double, "
                 "v_string string, storage_ts timestamp, source_file string")


def windows(spark, reqs):
    """reqs: (request, ordinal, mode, arg, [pids], lo_s, hi_s)."""
    rows = []
    for request, ordinal, mode, arg, pids, lo, hi in reqs:
        for slot, pid in enumerate(pids, 1):
            rows.append(("P1", "VIS", request, ordinal, mode, arg, slot, f"p{pid}", ts(lo), ts(hi), len(pids),
                         pid, sum(p is None for p in pids)))
    schema = ("product_id string, creator string, request string, ordinal int, mode string, arg double, slot int, "
              "param string, lo timestamp, hi timestamp, n_params int, pid bigint, n_unknown long")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def result(spark):
    samples = spark.createDataFrame(sample_rows(), SAMPLE_SCHEMA)
    w = windows(spark, [
        ("summ", 1, "summary", None, [1], 0, 4), ("p25", 2, "percentile", 25.0, [1], 0, 4),
        ("p75", 3, "percentile", 75.0, [1], 0, 4), ("fl", 4, "first_last", None, [1], 0, 4),
        ("lin", 5, "linear", None, [1], 0, 4), ("dist", 6, "dist", None, [1, 2], 0, 4),
        ("absd", 7, "absdist", None, [1, 2], 0, 4), ("dot", 8, "sumprod", None, [1, 2], 0, 4),
        ("corr", 9, "corr", None, [1, 3], 0, 4), ("empty", 10, "summary", None, [1], 10, 20),
        ("inv", 11, "count", None, [1], 4, 0), ("mis", 12, "dist", None, [1, 3], 0, 4),
        ("ghost", 13, "summary", None, [None], 0, 4), ("cmp", 14, "compressed", None, [2], 0, 4),
    ])
    out = E.enrich(w, samples, bin_seconds=2).toPandas()
    keyed = {(r.request, r.item, None if np.isnan(r.lag) else int(r.lag)): r for r in out.itertuples()}
    keyed["_all"] = out
    return keyed


def val(result, request, item, lag=None):
    return result[(request, item, lag)].value


def test_summary_worked_example(result):
    assert val(result, "summ", "cnt") == 4
    assert val(result, "summ", "sum") == pytest.approx(16)
    assert val(result, "summ", "avg") == pytest.approx(4)
    assert val(result, "summ", "std") == pytest.approx(3.082207, abs=1e-6)
    assert val(result, "summ", "var") == pytest.approx(9.5)
    assert val(result, "summ", "min") == 1 and val(result, "summ", "max") == 9
    assert val(result, "summ", "median") == pytest.approx(3)


def test_percentiles_and_first_last(result):
    assert val(result, "p25", "value") == pytest.approx(1.75)
    assert val(result, "p75", "value") == pytest.approx(5.25)
    assert val(result, "fl", "first") == 1 and val(result, "fl", "last") == 9


def test_linear_fit_against_numpy(result):
    x, y = np.array([0, 1, 2, 3.0]), np.array([1, 2, 4, 9.0])
    slope, intercept = np.polyfit(x, y, 1)
    assert val(result, "lin", "slope") == pytest.approx(slope) == pytest.approx(2.6)
    assert val(result, "lin", "intercept") == pytest.approx(intercept) == pytest.approx(0.1)
    assert val(result, "lin", "r2") == pytest.approx(0.889474, abs=1e-6)


def test_pair_modes(result):
    assert val(result, "dist", "value") == pytest.approx(5.099020, abs=1e-6)
    assert val(result, "absd", "value") == pytest.approx(8)
    assert val(result, "dot", "value") == pytest.approx(55)
    assert val(result, "corr", "corr", 0) == pytest.approx(10)
    assert val(result, "corr", "corr", 1) == pytest.approx(21)
    assert list(np.correlate([1, 2, 4, 9], [2, 2, 1], "valid")) == [10, 21]


def test_statuses(result):
    assert result[("empty", "cnt", None)].status == "no_data" and val(result, "empty", "cnt") == 0
    assert result[("inv", "value", None)].status == "no_data" and val(result, "inv", "value") == 0
    assert result[("mis", "value", None)].status == "length_mismatch"
    assert np.isnan(val(result, "mis", "value"))
    assert result[("ghost", None, None)].status == "unknown_parameter"


def test_compressed_keeps_changes(result):
    out = result["_all"]
    kept = sorted(out[out.request == "cmp"].value)
    assert kept == [1.0, 2.0, 5.0]


def test_interval_join_is_exact_for_any_bin_width(spark):
    samples = spark.createDataFrame(sample_rows(), SAMPLE_SCHEMA)
    w = windows(spark, [("a", 1, "table", None, [1], 0, 4), ("b", 2, "table", None, [1], 0.5, 3.2),
                        ("c", 3, "table", None, [2], 1, 1)])
    counts = []
    for width in (1, 2, 3600):
        ws = E.window_samples(w, samples, bin_seconds=width)
        counts.append(sorted(map(tuple, ws.select("request", F.unix_micros("ts")).collect())))
    assert counts[0] == counts[1] == counts[2]
    assert len(counts[0]) == 4 + 3


def test_pair_modes_against_numpy_on_random_series(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=3, deadline=None)
    @given(xs=st.lists(st.integers(-5, 5), min_size=1, max_size=7), ys=st.lists(st.integers(-5, 5), min_size=1,
                                                                              max_size=7))
    def check(xs, ys):
        rows = [(1, ts(i), 0, 11, None, float(v), None, ts(i + 10), "f") for i, v in enumerate(xs)]
        rows += [(2, ts(i + 0.5), 0, 11, None, float(v), None, ts(i + 10), "f") for i, v in enumerate(ys)]
        samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
        w = windows(spark, [("c", 1, "corr", None, [1, 2], 0, 100), ("d", 2, "sumprod", None, [1, 2], 0, 100)])
        out = E.enrich(w, samples, bin_seconds=3).toPandas()
        corr = out[out.request == "c"].sort_values("lag")
        big, small = (xs, ys) if len(xs) >= len(ys) else (ys, xs)
        expected = list(np.correlate(big, small, "valid")) if len(xs) >= len(ys) else list(
            np.correlate(big, small, "valid"))[::-1]
        assert [round(v) for v in corr.value] == [round(float(e)) for e in expected]
        dot = out[out.request == "d"].iloc[0]
        if len(xs) == len(ys):
            assert dot.value == pytest.approx(float(np.dot(xs, ys))) and dot.status == "ok"
        else:
            assert dot.status == "length_mismatch"

    check()


def test_products_with_equal_windows_share_one_evaluation(spark, small_dir, monkeypatch):
    from astrolabe.operators import enrich as E
    ts = dt.datetime(2031, 5, 1, 12)
    fields = ("product_id string, creator string, request string, ordinal int, mode string, arg double, slot int, "
              "param string, lo timestamp, hi timestamp, n_params int, pid long, n_unknown long")
    samples = spark.createDataFrame(
        [(7, ts + dt.timedelta(seconds=i), 0, 11, None, float(i), None, ts) for i in range(50)],
        "pid long, ts timestamp, validity int, type int, v_long long, v_double double, v_string string, storage_ts timestamp")
    joined = []
    plain = E.window_samples

    def counted(*args, **kwargs):
        out = plain(*args, **kwargs)
        joined.append(out.count())
        return out

    monkeypatch.setattr(E, "window_samples", counted)
    for n in (2, 20):
        for mode, values in (("table", range(50)), ("avg", [24.5])):
            rows = [(f"p{i}", "VIS", "r", 1, mode, None, 1, "P", ts, ts + dt.timedelta(hours=1), 1, 7, 0) for i in range(n)]
            got = E.enrich(spark.createDataFrame(rows, fields), samples).collect()
            assert sorted((r.product_id, r.value) for r in got) == sorted((f"p{i}", v) for i in range(n) for v in values)
    assert joined == [50, 0, 50, 0]  # statistics join no samples to windows


def series(spark, slot, times, values, texts=None, width=10):
    """Samples of one window as the interval join gives them, in time bins of so many seconds."""
    rows = [("P1", "r", slot, ts(t), None if v is None else float(v), texts and texts[i], t // width)
            for i, (t, v) in enumerate(zip(times, values))]
    return spark.createDataFrame(rows, "product_id string, request string, slot int, ts timestamp, value double, text string, "
                                       "bin long").repartition(3)


def test_long_series_are_numbered_over_many_bins(spark):
    times = [0, 1, 9, 10, 11, 35, 36, 90]
    got = E.numbered(series(spark, 1, times, [5, None, 5, 5, 1, None, 2, 3])).orderBy("position").collect()
    assert [(g.position, g.ts, g.value) for g in got] == list(zip(
        range(1, 7), map(ts, [0, 9, 10, 11, 36, 90]), [5, 5, 5, 1, 2, 3]))


def test_changes_on_the_border_of_bins(spark):
    times = [0, 9, 10, 19, 20, 50, 60, 61, 70]
    values = [1, 1, 1, 2, 3, 3, None, None, None]
    got = E.change_points(series(spark, 1, times, values, [None] * 8 + ["on"])).orderBy("ts").collect()
    assert [g.ts for g in got] == [ts(t) for t in (0, 19, 20, 60, 70)]


@pytest.mark.parametrize("n, m", [(900, 350), (350, 900), (700, 700), (40, 1), (1300, 1290)])
@pytest.mark.parametrize("direct", [0, 256])
def test_cross_correlation_by_blocks_equals_direct_sums(spark, monkeypatch, n, m, direct):
    monkeypatch.setattr(E, "DIRECT", direct)
    r = np.random.default_rng(n + m)
    x, y = r.normal(50, 9, n), r.normal(-3, 2, m)
    ws = series(spark, 1, range(n), x).unionByName(series(spark, 2, range(m), y))
    w = windows(spark, [("r", 1, "corr", None, [1, 2], 0, 9000)])
    got = E.cross_correlation(w, ws, block=100).orderBy("lag").collect()
    expected = np.correlate(x, y, "valid") if n >= m else np.correlate(y, x, "valid")[::-1]
    assert [g.lag for g in got] == list(range(abs(n - m) + 1))
    assert np.allclose([g.value for g in got], expected, rtol=1e-10, atol=1e-12 * np.linalg.norm(x) * np.linalg.norm(y))


def test_products_with_equal_windows_share_them(spark):
    from datetime import datetime
    day = [datetime(2031, 5, d) for d in (1, 2, 3)]
    rows = [(p, "VIS", "fixed", slot, 7 + slot, day[0], day[1]) for p in ("a", "b", "c") for slot in (1, 2)]
    rows += [("d", "VIS", "fixed", slot, 7 + slot, day[0], day[2]) for slot in (1, 2)]
    windows = spark.createDataFrame(rows, "product_id string, creator string, request string, slot int, pid long, lo timestamp, hi timestamp")
    mine, owners = E.shared_windows(windows)
    assert sorted((r.product_id, r.slot) for r in mine.collect()) == [("a", 1), ("a", 2), ("d", 1), ("d", 2)]
    assert {r.product_id: r._by for r in owners.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d"}


@pytest.mark.parametrize("held", [10_000, 0])
def test_neighbouring_pairs_equal_those_of_single_samples(spark, monkeypatch, held):
    monkeypatch.setattr(R, "HELD", held)
    r = np.random.default_rng(5)
    # Made-up series: 1 and 2 have values at most times, 3 is constant.
    value = {1: r.normal(20, 3, 400), 2: r.normal(-4, 1, 400), 3: np.full(400, 0.1)}
    rows = [(pid, ts(k), 0, 11, None, float(v), None, ts(k + 1), "f") for pid, vs in value.items() for k, v in enumerate(vs)
            if pid != 2 or k % 50]
    asked = [("fit", "linear", 1, 2, 51, 99), ("uneven", "dist", 1, 2, 40, 160), ("flat", "linear", 3, 1, 10, 90),
             ("lags", "corr", 1, 2, 10, 210), ("back", "corr", 2, 1, 10, 210), ("none", "corr", 1, 9, 0, 50), ("late", "sumprod", 1, 2, 900, 950)]
    w = windows(spark, [(name, k, mode, None, [x, y], lo, hi) for k, (name, mode, x, y, lo, hi) in enumerate(asked)])
    stats, lags = E.pair_results(w, spark.createDataFrame(rows, SAMPLE_SCHEMA).repartition(5))
    got = {g.request: g for g in stats.collect()}
    x, y = value[1][51:99], value[2][51:99]
    assert (got["fit"].slope, got["fit"].intercept) == pytest.approx(tuple(np.polyfit(x, y, 1)))
    assert (got["fit"].r2, got["fit"].dist) == pytest.approx((np.corrcoef(x, y)[0, 1] ** 2, np.linalg.norm(x - y)))
    assert (got["uneven"].status, got["uneven"].dist, got["late"].status, got["flat"].status) == ("length_mismatch", None, "no_data", "ok")
    assert got["flat"].sumprod == pytest.approx(0.1 * value[1][10:90].sum())
    found = {(g.request, g.lag): (g.value, g.status) for g in lags.collect()}
    gaps = np.array([value[2][k] for k in range(10, 210) if k % 50])
    for lag, v in enumerate(np.correlate(value[1][10:210], gaps, "valid")):
        assert (found.pop(("lags", lag))[0], found.pop(("back", lag))[0]) == pytest.approx((v, np.correlate(gaps, value[1][10:210], "valid")[lag]))
    assert found == {("none", None): (None, "no_data")}


def test_products_with_equal_windows_list_the_same_samples(spark, monkeypatch):
    # Made-up samples: one value each hour over three days, which changes every 24 hours.
    rows = [(1, ts(3600 * h), 0, 11, None, float(h // 24), None, ts(3600 * h), "f") for h in range(72)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    asked = windows(spark, [("all", 1, "table", None, [1], 0, 72 * 3600), ("steps", 2, "compressed", None, [1], 0, 72 * 3600),
                            ("day", 3, "compressed", None, [1], 12 * 3600, 36 * 3600), ("some", 4, "table", None, [1], 3600, 7300),
                            ("none", 5, "table", None, [1], 10, 20)])
    monkeypatch.setattr(E, "OWNERS", 2)
    asked = asked.withColumn("product_id", F.explode(F.when(F.col("request") == "day", F.array(*map(F.lit, "PQR"))).otherwise(
        F.array(*map(F.lit, "PQ")))))
    got = E.enrich(asked, samples).toPandas()
    for product in "PQR":
        mine = got[got["product_id"] == product]
        hours = {request: sorted((t - pd.Timestamp(ts(0))).total_seconds() / 3600 for t in g["ts"].dropna())
                 for request, g in mine.groupby("request")}
        every = {"all": list(range(72)), "steps": [0, 24, 48], "day": [12, 24], "some": [1, 2], "none": []}
        assert hours == (every if product != "R" else {"day": [12, 24]})
        assert list(mine[mine["request"] == "none"]["status"]) == ["no_data"] * (product != "R")


def test_listed_samples_leave_the_join_as_they_are(spark):
    samples = spark.createDataFrame(sample_rows(), SAMPLE_SCHEMA).drop("storage_ts").where("pid = 2")
    listed = E.listed_samples(windows(spark, [("cmp", 1, "compressed", None, [2], 0, 4)]), samples, 2)
    assert [r.value for r in listed.orderBy("ts").collect()] == [2, 1, 5]
    assert "partitioning(product_id" not in listed._jdf.queryExecution().executedPlan().toString()
