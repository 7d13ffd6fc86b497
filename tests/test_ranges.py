"""Statistics over time ranges against NumPy on the samples of each range."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrolabe.operators import ranges as R

T0 = dt.datetime(2031, 5, 3)
SAMPLES = ("pid long, ts timestamp, v_long long, v_double double, storage_ts timestamp, validity int, type int, "
           "v_string string, source_file string")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def samples(spark, rows):
    """rows: (pid, seconds, value)"""
    return spark.createDataFrame([(p, at(s), None, v, at(s + 1), 0, 11, None, "f") for p, s, v in rows], SAMPLES).repartition(5)


def ranges(spark, rows):
    return spark.createDataFrame([(p, at(a), at(b), q) for p, a, b, q in rows], "pid long, lo timestamp, hi timestamp, p double")


@pytest.fixture(scope="module")
def series():
    """Made-up series: a steady rise with noise on a high base, a constant, and one of few different values."""
    r = random.Random(1)
    rows = [(1, s, 1e6 + s / 50 + r.gauss(0, 1)) for s in sorted(r.sample(range(20_000), 2500))]
    rows += [(2, s, 7.3) for s in range(0, 20_000, 40)]
    rows += [(3, s / 2, r.choice([-1e308, 0.0, 1.0, 1.0, float("nan"), float("inf"), 1e308])) for s in range(3000)]
    return rows


def inside(series, pid, lo, hi):
    return [(s, v) for p, s, v in series if p == pid and lo <= s < hi and not np.isnan(v)]


def test_stats_equal_those_of_the_single_samples(spark, series):
    r = random.Random(2)
    asked = [(p, a, a + r.choice([1, 9, 60, 700, 9000, 20_000])) for p in (1, 2) for a in r.sample(range(-50, 20_000), 25)]
    asked += [(1, 0, 10), (1, 0, 20), (1, 100, 200), (1, 40, 7900), (1, 5, 5), (1, 9, 3), (9, 0, 50), (1, 30_000, 30_100)]
    got = {(g.pid, g.lo, g.hi): g for g in R.range_stats(
        ranges(spark, [(*x, None) for x in asked * 2]), samples(spark, series), widths=(10, 40, 400)).collect()}
    filled = 0
    for pid, lo, hi in set(asked):
        mine = inside(series, pid, lo, hi)
        g = got.get((pid, at(lo), at(hi)))
        assert (g is None) == (not mine)
        if not mine:
            continue
        filled += 1
        t, v = np.array([s - lo for s, _ in mine]), np.array([x for _, x in mine])
        assert (g.n, g.min, g.max, g.first, g.last) == (len(v), v.min(), v.max(), v[0], v[-1])
        assert (g.sum, g.avg, g["var"], g.std) == pytest.approx((v.sum(), v.mean(), v.var(), v.std()), rel=1e-9, abs=1e-9)
        if len(v) < 2:
            assert g.slope is g.intercept is g.r2 is None
        elif pid == 2:
            assert (g["var"], g.slope, g.r2) == (0, 0, None) and g.intercept == pytest.approx(7.3)
        else:
            slope, intercept = np.polyfit(t - t.mean(), v, 1)
            assert (g.slope, g.intercept) == pytest.approx((slope, intercept - slope * t.mean()), rel=1e-6)
            assert g.r2 == pytest.approx(np.corrcoef(t, v)[0, 1] ** 2, rel=1e-6, abs=1e-9)
    assert len(got) == filled > 40


@pytest.mark.parametrize("held, steps", [(10_000, 1000), (5, 4)])
def test_quantiles_equal_those_of_sorted_values(spark, series, monkeypatch, held, steps):
    monkeypatch.setattr(R, "HELD", held)
    monkeypatch.setattr(R, "STEPS", steps)
    asked = [(1, 0, 900, 50.0), (1, 100, 900, 50.0), (1, 0, 900, 12.5), (1, 0, 900, 0.0), (1, 0, 900, 100.0), (2, 0, 4000, 30.0),
             (3, 0, 100, 50.0), (3, 0, 100, 10.0), (3, 0, 101, 60.0), (3, 0, 101, 99.0), (1, 50, 50, 50.0), (9, 0, 10, 50.0)]
    got = {(g.pid, g.lo, g.hi, g.p): g.quantile for g in R.range_quantiles(
        ranges(spark, asked * 2), samples(spark, series), width=100).collect()}
    for pid, lo, hi, p in asked:
        v = sorted(x for _, x in inside(series, pid, lo, hi))
        found = got.get((pid, at(lo), at(hi), p))
        assert (found is None) == (not v)
        if v:
            place = p / 100 * (len(v) - 1)
            a, b = v[int(np.floor(place))], v[int(np.ceil(place))]
            assert found == pytest.approx(a if a == b else a + (place - np.floor(place)) * (b - a))


def test_long_ranges_take_few_bins(spark):
    one = ranges(spark, [(1, 7, 80 * 86_400 + 11, None)])
    whole, part = R.cut(one, R.WIDTHS)
    assert whole.count() < 100 and part.count() == 2
    width = F.element_at(F.array(*map(F.lit, R.WIDTHS)), F.col("level") + 1)
    covered = whole.agg(F.sum(width)).first()[0]
    assert 80 * 86_400 - 600 <= covered <= 80 * 86_400
