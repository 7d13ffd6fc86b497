"""Every job that has a SQL statement of its result is compared with DuckDB on the same tables."""

import pytest

from astrolabe.plans import analysis, ingest, products
from helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_error(spark, folder):
    """Each reported quantile is a value of its group whose rank lies within 0.01 n + 1 of q n."""
    import os

    import numpy as np

    from helpers import duck
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = analysis.approx_bucket_quantiles(spark, data_dir).toPandas()
    exact = duck(data_dir).execute("""
        WITH cur AS (SELECT * FROM tm_samples
                     QUALIFY row_number() OVER (PARTITION BY pid, ts ORDER BY storage_ts DESC) = 1),
        v AS (SELECT pid, date_trunc('hour', ts) AS h,
                     coalesce(CASE WHEN isnan(v_double) THEN NULL ELSE v_double END, CAST(v_long AS DOUBLE)) AS x
              FROM cur WHERE validity = 0)
        SELECT pid, epoch_us(h) AS h, list_sort(list(x)) AS xs FROM v WHERE x IS NOT NULL GROUP BY pid, h""").df()
    groups = {(r.pid, r.h): np.asarray(r.xs) for r in exact.itertuples()}
    assert len(got) == len(groups)
    for r in got.itertuples():
        xs = groups[(r.pid, r.interval_start.value // 1000 if hasattr(r.interval_start, "value") else r.interval_start)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            ranks = np.nonzero(xs == v)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_definition_merge_on_folders_with_definition_files(spark, folder):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(ingest.ingest_definitions(spark, path), ingest.INGEST_DEFINITIONS_SQL, path) > 0


def test_product_items_against_a_direct_reading(spark, data_dir):
    """Each product's items equal the flattened record of the observation its name refers to."""
    import pandas as pd

    from astrolabe.operators.survey import flatten_document
    got = products.product_observation_items(spark, data_dir).toPandas()
    plan = pd.read_parquet(f"{data_dir}/survey_plan.parquet")
    records = {int(r.obs_id): set(flatten_document(r.xml)) for r in plan.itertuples()}
    cat = products.product_catalog(spark, data_dir).select("product_id", "obs_id").toPandas()
    expected = set()
    for r in cat.itertuples():
        if r.obs_id is not None and int(r.obs_id) in records:
            expected |= {(r.product_id, int(r.obs_id), i, v) for i, v in records[int(r.obs_id)]}
    assert set(zip(got.product_id, got.obs_id, got.item, got.value)) == expected
    assert len(got) == len(expected)
