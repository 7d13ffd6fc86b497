"""Reports on made-up tables small enough to check by eye."""

import datetime as dt

from astrolabe.operators import packets as PK
from astrolabe.plans import products


def test_every_exposure_has_all_extensions(spark):
    packets = spark.createDataFrame([("f", "header"), ("f", "header"), ("g", "science")], "file_name string, kind string")
    sci = spark.createDataFrame([("f", 1, 5, 0, 0), ("f", 1, 5, 0, 0), ("f", 1, 5, 2086, 2128), ("f", 1, 40, 0, 0), ("g", 0, 5, 0, 0)],
                                "file_name string, header_no int, ccd int, row int, col int")
    got = {(r.exposure, r.ext): r for r in PK.focal_plane_layout(packets, sci).collect()}
    assert len(got) == 288 and {e for _, e in got} == set(range(1, 145))
    assert (got[1, 1].name, got[1, 1].quadrant, got[1, 1].n_packets) == ("CCD_1-6.1", "E", 2)
    assert (got[1, 3].name, got[1, 3].quadrant, got[1, 3].n_packets) == ("CCD_1-6.3", "G", 1)
    assert sum(r.n_packets for r in got.values()) == 3


def test_survey_progress_has_planned_and_unplanned_observations(spark, tmp_path):
    xml = '<Observation id="7"><Exposure><Instrument> VIS\n</Instrument><Duration>60</Duration></Exposure></Observation>'
    spark.createDataFrame([(7, "p", xml), (8, "p", "<Observation")], "obs_id long, plan_file string, xml string").write.parquet(
        f"{tmp_path}/survey_plan.parquet")
    names = ["EUC_VIS_00007-1_20310501T000000.0Z_01.00.fits", "EUC_NIR_00007-1_20310502T000000.0Z_01.00.fits"]
    spark.createDataFrame([(f"/a/{n}", 1, dt.datetime(2031, 5, 1), None) for n in names],
                          "path string, size long, modified timestamp, json_text string").write.parquet(
        f"{tmp_path}/product_files.parquet")
    got = {r.obs_id: r for r in products.survey_progress(spark, str(tmp_path)).collect()}
    assert set(got) >= {7, 8} and got[7].planned and (got[7].instrument, got[7].duration_s) == ("VIS", 60.0)
    assert (got[8].planned, got[8].instrument, got[8].n_products) == (True, None, 0)
    assert got[7].n_products == 2 * got[7].n_instrument


def test_odd_json_and_boxes(spark):
    from astrolabe.operators.images import image_cutouts
    from astrolabe.operators.products import scan_json_metadata
    from astrolabe.operators.survey import scan_observations
    rows = ['{"header": {"b": 1, "a": "x"}} junk', '{"header": "x"}', '{"header": 1, "METADATA": null}', '{"header": {"b": 1, "a": "x"}}', "[]", ""]
    got = scan_json_metadata(spark.createDataFrame(list(enumerate(rows)), "path long, json_text string")).orderBy("path").collect()
    assert [(r.section, r.meta) for r in got] == [(None, None), ("header", '"x"'), ("METADATA", "null"),
                                                  ("header", '{"b":1,"a":"x"}'), (None, None), (None, None)]
    lines = spark.createDataFrame([(1, 0, 0, [1, 2, 3])], "image_id long, ext int, y int, pixels array<int>")
    boxes = spark.createDataFrame([(1, 0, -1, 5, -1, 2)], "image_id long, ext int, y0 int, y1 int, x0 int, x1 int")
    assert image_cutouts(lines, boxes).first().pixels == [1, 2]
    plan = spark.createDataFrame([(1, '<Observation id="a"><Field>f</Field></Observation>'), (2, "<Observation"), (3, "<Observation id='3'/>")],
                                 "obs_id long, xml string")
    assert sorted((r.obs_id or 0, r.field, r.n_pointing) for r in scan_observations(plan).collect()) == [
        (0, "f", 0), (2, None, None), (3, None, 0)]
