"""Enhanced copies of small FITS files made by the tests, and requests that name a function."""

import datetime as dt

import numpy as np

from astrolabe.operators import enrich


def test_requests_name_registered_functions(spark):
    day = dt.datetime(2031, 5, 1)
    cards = [{"key": "DATE_OBS", "value": "2031-05-01T00:00:00"}, {"key": "EXPTIME", "value": "60"}]
    products = spark.createDataFrame([("p", "VIS", [{"hdu": 0, "cards": cards}])],
                                     "product_id string, creator string, hdus array<struct<hdu:int,cards:array<struct<key:string,value:string>>>>")
    requests = spark.createDataFrame(
        [("VIS", name, k, [param], "observation", None, None, mode, None, function) for k, (name, param, mode, function) in enumerate([
            ("change", "A", "custom", "net_change"), ("empty", "B", "custom", "net_change"), ("code", "A", "custom", "exit()"),
            ("plain", "A", "max", None), ("unnamed", "A", "custom", None)], 1)],
        "creator string, request string, ordinal int, params array<string>, span_type string, begin_s long, end_s long, "
        "mode string, arg double, function string")
    catalog = spark.createDataFrame([(1, "A", "TM"), (2, "B", "TM")], "pid long, name string, sys_elem string")
    samples = spark.createDataFrame([(1, day + dt.timedelta(seconds=s), 0, None, v, None, day) for s, v in [(1, 2.0), (9, 7.0), (60, 99.0)]],
                                    "pid long, ts timestamp, validity int, v_long long, v_double double, v_string string, storage_ts timestamp")
    got = {r.request: (r.value, r.status) for r in enrich.enrich(enrich.product_windows(products, requests, catalog), samples).collect()}
    assert got == {"change": (5.0, "ok"), "empty": (None, "no_data"), "code": (None, "unsupported_request"), "plain": (7.0, "ok"),
                   "unnamed": (None, "unsupported_request")}


def test_cards_count_listed_samples_without_storing_them(spark):
    from astrolabe.operators.cards import header_cards, one_row_each
    # Made-up results: a listed series, a correlation at three lags, and one at a single lag.
    rows = [("P", "tab", 1, "table", "sample", None, float(v), "ok") for v in range(100)]
    rows += [("P", "lags", 2, "corr", "corr", k, float(k), "ok") for k in range(3)] + [("P", "lag", 3, "corr", "corr", 0, 7.0, "ok")]
    results = spark.createDataFrame(rows, "product_id string, request string, ordinal int, mode string, item string, lag int, "
                                          "value double, status string")
    assert one_row_each(results).count() == 4
    assert {(r.keyword, r.text_value, r.num_value) for r in header_cards(results).collect()} == {
        ("HMS01", "tab", None), ("HMS02", "lags", None), ("HMS03", "lag", None), ("HMS03VAL", None, 7.0)}
