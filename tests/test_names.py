"""Product names, calendars and epochs on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from astrolabe.functions.timefmt import epoch_to_timestamp, ydoy_epoch_ms, ydoy_fields
from astrolabe.operators.products import calendar_columns, product_catalog


def catalog(spark, names):
    rows = [(f"/archive/x/{n}",) for n in names]
    return {r.name: r for r in product_catalog(spark.createDataFrame(rows, "path string")).collect()}


def test_instance_tokens(spark):
    names = [f"ABC_{m}_20240102T030405.0Z_01.02.fits" for m in
             ["LE1_NIR-00077", "NIR_C-500-2-J", "SIM_TIPS-3", "MER_BIG-TILE-VIS-NIR", "QLA_SIM-VIS-00012-1-W-Quick"]]
    got = catalog(spark, names)
    a = got[names[0]]
    assert (a.creator, a.type, a.obs_id) == ("NIR", "LE1_NIR", "00077")
    b = got[names[1]]
    assert (b.creator, b.type, b.obs_mode, b.obs_id, b.exposure, b.spectral_band) == ("NIR", "NIR", "Calib", "500", 2,
                                                                                     "J")
    c = got[names[2]]
    assert (c.creator, c.type, c.data_type, c.exposure) == ("SIM", "SIM", "TIPS", 3)
    d = got[names[3]]
    assert (d.creator, d.type, d.additional) == ("NIR", "MER_NIR", "BIG-TILE")
    e = got[names[4]]
    assert (e.creator, e.type, e.obs_id, e.exposure, e.obs_mode, e.additional) == (
        "VIS", "QLA_VIS", "00012", 1, "Wide", "SIM-Quick")
    assert a.format == "FITS" and a.version == "01.02" and a.mission == "ABC"
    assert a.name_ts == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_missing_version_and_mismatch(spark):
    good = "ABC_DEF_inst-1_20240102T030405Z.json"
    got = catalog(spark, [good, "not_a_product.fits", "abc_DEF_x_20240102T030405Z.fits"])
    assert list(got) == [good]
    assert got[good].version is None and got[good].format == "JSON"


def test_calendar_columns(spark):
    df = spark.createDataFrame([("p", dt.datetime(2024, 12, 31, 1)), ("q", dt.datetime(1900, 3, 1))],
                               "product_id string, name_ts timestamp")
    rows = {r.product_id: r for r in calendar_columns(df).collect()}
    assert (rows["p"].doy, rows["p"].leap) == (366, True)
    assert (rows["q"].month, rows["q"].leap) == (3, False)


@pytest.mark.parametrize("text,micros", [("2018-359T12:00:00", 1545739200000000),
                                         ("2020-366T00:00:00.250", 1609372800250000),
                                         ("2018-366T12:00:00", None), ("2018-000T00:00:00", None),
                                         ("2018-010T24:00:00", None)])
def test_day_of_year_times(spark, text, micros):
    df = spark.createDataFrame([(text,)], "t string")
    ms = df.select(ydoy_epoch_ms(ydoy_fields(F.col("t"))).alias("ms")).first().ms
    assert (None if ms is None else ms * 1000) == micros


def test_epoch_units(spark):
    df = spark.createDataFrame([(1, "s"), (1500, "ms"), (7, "us")], "e long, u string")
    got = [r.t for r in df.select(epoch_to_timestamp(F.col("e"), F.col("u")).alias("t")).collect()]
    base = dt.datetime(1970, 1, 1)
    assert got == [base + dt.timedelta(seconds=1), base + dt.timedelta(milliseconds=1500),
                   base + dt.timedelta(microseconds=7)]


def test_header_scan_last_card_wins_and_windows(spark):
    from astrolabe.operators.enrich import product_windows
    from astrolabe.operators.products import scan_product_headers
    hdus = [{"hdu": 0, "dims": [], "cards": [
                {"key": "DATE_OBS", "value": "2031-05-02T00:00:00", "comment": None},
                {"key": "EXPTIME", "value": "10", "comment": "s"},
                {"key": "DATE_OBS", "value": "2031-05-03T00:00:00.5", "comment": None}]},
            {"hdu": 1, "dims": [4, 2], "cards": [{"key": "XTENSION", "value": "IMAGE", "comment": None}]}]
    schema = ("path string, hdus array<struct<hdu:int, dims:array<int>, "
              "cards:array<struct<key:string, value:string, comment:string>>>>")
    name = "/a/ABC_DEF_VIS-1_20310503T000000Z_01.fits"
    df = spark.createDataFrame([(name, hdus)], schema)
    rows = {r.hdu: r for r in scan_product_headers(df).collect()}
    assert rows[0].header["DATE_OBS"] == "2031-05-03T00:00:00.5" and rows[0].n_hdus == 2 and rows[0].data_hdu == 1
    products = product_catalog(df, keep=("hdus",))
    reqs = spark.createDataFrame([("VIS", "r", 1, ["P"], "modified", 5, -2, "avg", None)],
                                 "creator string, request string, ordinal int, params array<string>, "
                                 "span_type string, begin_s long, end_s long, mode string, arg double")
    w = product_windows(products, reqs).first()
    assert w.lo == dt.datetime(2031, 5, 3, 0, 0, 5, 500000) and w.hi == dt.datetime(2031, 5, 3, 0, 0, 8, 500000)
