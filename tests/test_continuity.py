"""Gaps, last known values and the live board against direct readings of made-up samples."""

import datetime as dt
import random
import statistics

import pytest

from astrolabe.operators.continuity import last_known, telemetry_gaps
from astrolabe.streaming import flows

SAMPLES = "pid long, ts timestamp, validity int, v_long long, v_double double, v_string string, storage_ts timestamp"
START = dt.datetime(2031, 5, 1)


def seconds(s):
    return START + dt.timedelta(seconds=s)


@pytest.fixture(scope="module")
def rows():
    """Three parameters over weeks, with long silences, repeats, corrections and samples without a value."""
    r, out = random.Random(5), []
    for pid, step in ((1, 60), (2, 7000), (3, 90_000)):
        at = 0
        for n in range(200):
            at += step * (50 if r.random() < 0.03 else 1) + r.choice((0, 0, 1))
            for again in range(r.choice((1, 1, 2))):
                value = r.choice((None, float("nan"), 1.5, 2.5))
                out.append((pid, seconds(at), 0, None, value, r.choice((None, "on")) if n % 7 == 0 else None, seconds(at + again)))
    return [*out, *out[:50]]


def test_gaps_are_long_against_the_median_interval(spark, rows):
    catalog = spark.createDataFrame([(1, "A", "TM"), (2, "B", "SIM")], "pid long, name string, sys_elem string")
    expected = []
    for pid in (1, 2, 3):
        times = sorted({r[1] for r in rows if r[0] == pid})
        steps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        expected += [(pid, a, s, statistics.median(steps)) for a, s in zip(times, steps) if s > 10 * statistics.median(steps)]
    few = [(4, seconds(s), 0, 1, None, None, seconds(s)) for s in (0, 10 ** 6)]
    got = telemetry_gaps(spark.createDataFrame(rows + few, SAMPLES), catalog).collect()
    assert expected and sorted((r.pid, r.gap_start, r.gap_s, r.usual_s) for r in got) == expected
    assert {(r.pid, r.name) for r in got} <= {(1, "A"), (2, "B"), (3, None)}


def test_last_known_value_is_found_however_old(spark, rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r[6]):
        latest[r[0], r[1]] = r
    with_value = [r for r in latest.values() if (r[4] is not None and r[4] == r[4]) or r[5] is not None]
    moments = [(pid, r[1] + dt.timedelta(seconds=d)) for pid in (1, 2, 3, 9) for r in rows[::9] for d in (-1, 0, 3600)]
    expected = {}
    for pid, at in moments:
        before = [r for r in with_value if r[0] == pid and r[1] <= at]
        if before:
            expected[pid, at] = max(before, key=lambda r: r[1])[1]
    samples = spark.createDataFrame(rows, SAMPLES)
    asked = spark.createDataFrame([*moments, (None, START), (1, None)], "pid long, at timestamp")
    got = {(r.pid, r.at): r.ts for r in last_known(asked, samples).collect()}
    assert got == expected
    assert last_known(asked.limit(0), samples).count() == 0


def test_late_samples_do_not_replace_newer_ones_on_the_board(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")

    def add(*samples):
        made = [(pid, seconds(at), 0, value, None, None, seconds(at + late)) for pid, at, value, late in samples]
        spark.createDataFrame(made, SAMPLES).coalesce(1).write.mode("append").parquet(f"{folder}/tm_samples.parquet")
        for _ in range(2):
            flows.stream_latest_values(flows.table_stream(spark, folder, "tm_samples"), out, f"{out}/progress")
        return {r.pid: r.value for r in flows.latest_values(spark, out).collect()}

    assert add((1, 10, 5, 0), (1, 9, 4, 50), (2, 1, None, 0)) == {1: 5.0, 2: None}
    assert add((1, 8, 3, 99), (1, 10, 6, 1), (3, 1, 7, 0)) == {1: 6.0, 2: None, 3: 7.0}
