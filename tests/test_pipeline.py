import pytest

from featureloom.plans import pipeline_jobs as pj
from tests.helpers import assert_same

CASES = [
    ("build_features", pj.build_features, pj.BUILD_FEATURES_SQL),
    ("environment_build", pj.environment_build, pj.ENVIRONMENT_BUILD_SQL),
    ("incremental_rebuild", pj.incremental_rebuild, pj.INCREMENTAL_REBUILD_SQL),
    ("restate_touched_days", pj.restate_touched_days, pj.RESTATE_TOUCHED_DAYS_SQL),
    ("backfill_run", pj.backfill_run, pj.BACKFILL_RUN_SQL),
    ("publish_gold", pj.publish_gold, pj.PUBLISH_GOLD_SQL),
    ("publish_window", pj.publish_window, pj.PUBLISH_WINDOW_SQL),
    ("scan_model", pj.scan_model, pj.SCAN_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


def test_sql_model_equals_operator(spark, data_root):
    from featureloom.plans import model_jobs as mj

    table_dir = f"{data_root}/sf0.01"
    assert_same(mj.sql_model_run(spark, table_dir), mj.SQL_MODEL_RUN_SQL, table_dir)


def test_post_write_hook_publishes_the_model_window_to_gold(spark, data_root):
    from featureloom.plans import model_jobs as mj

    table_dir = f"{data_root}/sf0.01"
    assert_same(mj.post_write_hook(spark, table_dir), mj.SQL_MODEL_RUN_SQL, table_dir)


def test_python_model_equals_training_table(spark, data_root):
    from featureloom.plans import model_jobs as mj

    table_dir = f"{data_root}/sf0.01"
    got = mj.python_model_run(spark, table_dir)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "timestamp_ntz", "boolean"]
    assert_same(got, pj.BUILD_FEATURES_SQL, table_dir)


def test_frame_batches_match_built_in_functions(spark, data_root):
    from pyspark.sql import functions as F

    from featureloom.plans import feature_jobs as fj
    from featureloom.plans import model_jobs as mj
    from tests.helpers import rows_of

    table_dir = f"{data_root}/odd"
    want = fj.feature_retention(spark, table_dir).withColumn("mean_retention", F.sqrt("mean_cust_retention"))
    assert rows_of(mj.frame_batches(spark, table_dir)) == rows_of(want)


@pytest.mark.parametrize("env", ["prod", "dev"])
def test_publish_hook_copies_each_stored_window_to_gold_in_production(spark, sf0001, tmp_dir, env):
    from featureloom.plans import model_jobs as mj
    from featureloom.plans import pipeline as pl
    from featureloom.plans import silver
    from featureloom.plans.jobs_common import COST_DROPS, drops_of
    from featureloom.plans.models import run_sql_model
    from featureloom.plans.store import FeatureStore
    from featureloom.schemas import COST_SPREAD_SCHEMA
    from featureloom.sources.tables import path_exists, read_table
    from tests.helpers import rows_of

    store = FeatureStore(f"{tmp_dir}/store")
    silver.ingest_drops(spark, drops_of(spark, sf0001, COST_DROPS), store.silver_path("dev", pl.SILVER_2))
    inputs = {"silver_2": pl.read_silver(spark, store, "dev", pl.SILVER_2)}
    hook = pl.publish_hook(store, env)
    windows = [("2024-11-10 00:00:00", "2024-11-12 00:00:00"), ("2024-11-11 12:00:00", "2024-11-14 00:00:00")]
    for start, end in windows:
        run_sql_model(spark, store, "dev", mj.COST_SPREAD_MODEL, inputs, start, end, {"part_limit": 4}, hooks=[hook])
    gold = store.gold_path("cust_cost_spread")
    if env != "prod":
        assert not path_exists(spark, gold)
        return
    stored = store.read_model(spark, "dev", "cust_cost_spread", windows[0][0], windows[1][1], COST_SPREAD_SCHEMA)
    assert rows_of(read_table(spark, gold, COST_SPREAD_SCHEMA)) == rows_of(stored)
