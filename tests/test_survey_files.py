"""Survey-plan records, file classification and inventories on small hand-built rows."""

import datetime as dt

from astrolabe.operators import files as FL
from astrolabe.operators import survey as SV

DOC = ('<Observation id="7" type="X"><Field>deep north</Field>'
       '<Pointing n="a"><Ra unit="deg">1.50</Ra></Pointing><Pointing n="b"><Ra>2</Ra></Pointing>'
       '<Note>  </Note></Observation>')


def test_flatten_example(spark):
    df = spark.createDataFrame([(7, "plan", DOC)], "obs_id long, plan_file string, xml string")
    got = {(r.item, r.value) for r in SV.flatten_observations(df).collect()}
    assert got == {("ObsId", "7"), ("Field", "deepnorth"), ("Pointing.1:n", "a"), ("Pointing.1.Ra", "1.50"),
                   ("Pointing.1.Ra:unit", "deg"), ("Pointing.2:n", "b"), ("Pointing.2.Ra", "2")}


def test_scan_observations_keeps_literal_text(spark):
    bad = "<Observation id='8'><Field>x</Fie"  # made-up truncated document for the test
    df = spark.createDataFrame([(7, "plan", DOC), (8, "plan", bad)], "obs_id long, plan_file string, xml string")
    rows = {r.obs_id: r for r in SV.scan_observations(df).collect()}
    assert rows[7].field == "deep north" and rows[7].n_pointing == 2 and list(rows[7].ra) == ["1.50", "2"]
    assert rows[7].n_dither == 0
    assert rows[8].n_pointing is None


def test_classify_by_priority(spark):
    rules = spark.createDataFrame([("LOG", r"\.log$", "logs", 2), ("TM", "^TM", "tm", 1), ("ANY", "A", "any", 3)],
                                  "rule string, pattern string, dir string, priority int")
    files = spark.createDataFrame([("/f/in/TMx.log", 1, dt.datetime(2031, 5, 1)), ("/f/in/b.log", 1, dt.datetime(2031, 5, 1)),
                                   ("/f/in/zzz", 1, dt.datetime(2031, 5, 1)), ("/f/in/dir/", 0, dt.datetime(2031, 5, 1))],
                                  "path string, length long, modified timestamp")
    got = {r.name: (r.rule, r.dir, r.ok) for r in FL.classify_files(files, rules).collect()}
    assert got == {"TMx.log": ("TM", "tm", True), "b.log": ("LOG", "logs", True), "zzz": (None, None, False)}


def test_new_files_baseline_and_rewrites(spark):
    d = dt.datetime
    rows = [("/a", d(2031, 5, 1, 5)), ("/b", d(2031, 5, 2, 1)), ("/b", d(2031, 5, 3, 1)), ("/c", d(2031, 5, 3, 23)),
            ("/d/", d(2031, 5, 2))]
    df = spark.createDataFrame(rows, "path string, modified timestamp")
    got = sorted((str(r.day), r.path) for r in FL.new_files(df, "2031-05-01").collect())
    assert got == [("2031-05-02", "/b"), ("2031-05-03", "/c")]


def test_flow_parts_take_the_first_in_segment(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("/flows/GND/A/in/evt/sub/in/x.dat",), ("/other/x",)], "path string")
    parts = FL.flow_parts(F.col("path"))
    got = df.select(parts["source"].alias("s"), parts["flow"].alias("f"), parts["rest"].alias("r")).collect()
    assert (got[0].s, got[0].f, got[0].r) == ("GND_A", "evt", "sub/in/x.dat")
    assert (got[1].s, got[1].f) == (None, None)


def test_scan_observations_against_a_direct_reading(spark, data_dir):
    """Counts, literal texts and Ra values equal a plain ElementTree reading of every document."""
    import xml.etree.ElementTree as ET

    import pandas as pd

    from astrolabe.plans import products
    got = {r.obs_id: r for r in products.scan_observations(spark, data_dir).collect()}
    plan = pd.read_parquet(f"{data_dir}/survey_plan.parquet")
    assert len(got) == len(plan)
    for r in plan.itertuples():
        root = ET.fromstring(r.xml)
        g = got[int(root.get("id"))]
        assert g.obs_type == root.get("type")
        assert g.n_pointing == len(root.findall("Pointing")) and g.n_dither == len(root.findall("Dither"))
        assert list(g.ra) == [p.find("Ra").text for p in root.findall("Pointing")]
        field = root.find("Field")
        if field is not None:
            assert g.field == (field.text or "")


def test_definitions_keep_parameters_without_an_element(spark):
    from astrolabe.operators.ingest import ingest_definitions
    catalog = spark.createDataFrame(
        [(1, "A", "TM", "old", None, 10, 10, True), (2, "A", None, "stays", None, 10, 10, True), (3, "A", "SIM", "stays", None, 10, 10, True)],
        "pid long, name string, sys_elem string, description string, unit string, type int, raw_type int, active boolean")
    text = ["Parameter, Type, Description, Unit, Active", "A, DOUBLE, changed, K, 1", "B, DOUBLE, fresh, K, 1"]
    lines = spark.createDataFrame([("ParamDef_1.csv", i + 1, line) for i, line in enumerate(text)],
                                  "file_name string, line_no int, line string")
    got = ingest_definitions(lines, catalog)["catalog"].collect()
    assert sorted((r.pid, r.sys_elem, r.description, r.change) for r in got if r.sys_elem) == [
        (1, "TM", "changed", "updated"), (3, "SIM", "stays", "unchanged"), (4, "TM", "fresh", "new")]
    assert [(r.pid, r.description) for r in got if r.sys_elem is None] == [(2, "stays")]
