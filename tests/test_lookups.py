"""Point lookups read only the days and ranges of their keys. All samples are made up."""

import datetime as dt
import re

from astrolabe.operators.telemetry import near_keys, samples_by_key

SAMPLES = "pid long, ts timestamp, validity int, v_long long, v_double double, v_string string, storage_ts timestamp, day date"


def at(day, second=0):
    return dt.datetime(2031, 5, day, 12, 0, second)


def stored_samples(spark, folder):
    rows = [(pid, at(d), 1, pid * d + again, None, None, at(20, again), at(d).date())
            for pid in (1, 2, 3) for d in (1, 2, 3, 4) for again in (0, 1)]
    spark.createDataFrame(rows, SAMPLES).write.partitionBy("day").parquet(folder)
    return spark.read.parquet(folder)


def test_lookups_find_the_latest_row_of_each_key_and_skip_other_days(spark, tmp_path, capsys):
    samples = stored_samples(spark, str(tmp_path / "samples"))
    keys = spark.createDataFrame([(1, at(1)), (2, at(4)), (2, at(4)), (2, at(4, 1)), (9, at(1)), (None, at(3)), (3, None)],
                                 "pid long, ts timestamp")
    found = samples_by_key(samples, keys)
    assert sorted((r.pid, r.ts.day, r.v_long) for r in found.collect()) == [(1, 1, 2), (2, 4, 9)]
    near_keys(samples, keys).explain("formatted")
    plan = capsys.readouterr().out
    by_day = re.search(r"PartitionFilters: (.*)", plan)[1]
    assert "2031-05-01" in by_day and "2031-05-04" in by_day and "2031-05-03" not in by_day
    assert "GreaterThanOrEqual(pid,1)" in plan and "LessThanOrEqual(pid,9)" in plan


def test_lookups_without_keys_find_nothing(spark, tmp_path):
    samples = stored_samples(spark, str(tmp_path / "samples"))
    assert samples_by_key(samples, spark.createDataFrame([], "pid long, ts timestamp")).count() == 0
    assert samples_by_key(samples.drop("day"), spark.createDataFrame([(1, at(1))], "pid long, ts timestamp")).count() == 1
