"""Plan shape: filters reach the scan, the interval join is an equi-join, calendar work stays in the JVM."""

from pyspark.sql import functions as F

from astrolabe.functions.timefmt import render, ydoy_epoch_ms, ydoy_fields
from astrolabe.plans import enrichment, telemetry


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_filters_are_pushed_to_the_scan(spark, data_dir):
    text = plan_text(telemetry.samples_by_name(spark, data_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in text or "GreaterThanOrEqual(ts" in text
    assert "In(pid" in text
    assert "source_file" not in text.split("ReadSchema")[1].split("\n")[0]


def test_interval_join_has_no_nested_loop(spark, data_dir):
    text = plan_text(enrichment.window_samples(spark, data_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_calendar_expressions_need_no_python(spark):
    df = spark.createDataFrame([("2031-123T01:02:03.004",)], "t string")
    out = df.select(ydoy_epoch_ms(ydoy_fields(F.col("t"))).alias("ms"),
                    render(F.timestamp_millis(F.lit(0)))["iso"].alias("iso"))
    text = plan_text(out)
    assert "Python" not in text and "ArrowEval" not in text
    row = out.first()
    assert row.ms == 1935536523004 and row.iso == "1970-01-01T00:00:00.000000Z"


def test_mixed_enrichment_agrees_with_single_mode_reports(spark, data_dir):
    mixed = enrichment.enrich_products(spark, data_dir).where("mode = 'summary' AND status <> 'unknown_parameter'")
    got = {(r.product_id, r.request, r.item): r.value for r in mixed.collect()}
    summary = enrichment.window_summary(spark, data_dir).collect()
    assert summary
    for r in summary:
        assert got[(r.product_id, r.request, "cnt")] == r.cnt
        for item in ("sum", "avg", "std", "var", "min", "max", "median"):
            a, b = got[(r.product_id, r.request, item)], getattr(r, item)
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    corr = enrichment.pair_cross_correlation(spark, data_dir).collect()
    mixed_corr = {(r.product_id, r.request, r.lag): (r.value, r.status) for r in
                  enrichment.enrich_products(spark, data_dir).where("mode = 'corr'").collect()}
    for r in corr:
        v, st = mixed_corr[(r.product_id, r.request, r.lag)]
        assert st == r.status and ((v is None and r.value is None) or abs(v - r.value) < 1e-6)


def test_day_partitions_are_pruned(spark, data_dir):
    import tempfile

    from astrolabe.operators import ingest as I
    from astrolabe.operators.telemetry import select_samples
    from astrolabe.sources.tables import read_table
    out = tempfile.mkdtemp(prefix="days-")
    res = I.ingest_samples(read_table(spark, data_dir, "import_lines"), read_table(spark, data_dir, "param_defs"))
    I.write_samples(res["samples"], out)
    stored = I.read_samples(spark, out)
    sel = select_samples(stored, None, "2031-05-03 00:00:00", "2031-05-04 00:00:00", columns=("v_double",))
    text = plan_text(sel)
    assert "PartitionFilters: [isnotnull(day" in text
    days = {r.ts.date().isoformat() for r in sel.collect()}
    assert days <= {"2031-05-03"}


def test_busy_parameter_days_are_spread_over_tasks(spark, data_dir):
    text = plan_text(telemetry.sample_corrections(spark, data_dir))
    first = text[text.rindex("Exchange hashpartitioning"):].split("\n")[0]
    assert "ts#" in first
