import pytest

from featureloom.plans import feature_jobs as fj
from featureloom.plans import feature_sql as q
from tests.helpers import assert_same

CASES = [
    ("training_set", fj.training_set, q.TRAINING_SET_SQL),
    ("feature_retention", fj.feature_retention, q.FEATURE_RETENTION_SQL),
    ("feature_cost_spread", fj.feature_cost_spread, q.FEATURE_COST_SPREAD_SQL),
    ("latest_features", fj.latest_features, q.LATEST_FEATURES_SQL),
    ("grouped_mean", fj.grouped_mean, q.GROUPED_MEAN_SQL),
    ("threshold_label", fj.threshold_label, q.THRESHOLD_LABEL_SQL),
    ("conform_schema", fj.conform_schema, q.CONFORM_SCHEMA_SQL),
    ("join_coverage", fj.join_coverage, q.JOIN_COVERAGE_SQL),
    ("threshold_sweep", fj.threshold_sweep, q.THRESHOLD_SWEEP_SQL),
    ("audit_violations", fj.audit_violations, q.AUDIT_VIOLATIONS_SQL),
    ("grain_check", fj.grain_check, q.GRAIN_CHECK_SQL),
    ("observation_duplicates", fj.observation_duplicates, q.OBSERVATION_DUPLICATES_SQL),
    ("expected_rows_diff", fj.expected_rows_diff, q.EXPECTED_ROWS_DIFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_from_drops_equal_features_of_their_silver(spark, data_root, folder):
    from featureloom.operators import features as feat
    from featureloom.plans.jobs_common import COST_DROPS, RETENTION_DROPS, drops_of
    from featureloom.plans.silver import silver_view
    from tests.helpers import rows_of

    table_dir = f"{data_root}/{folder}"
    retention = drops_of(spark, table_dir, RETENTION_DROPS)
    cost = drops_of(spark, table_dir, COST_DROPS)
    window = ("2024-11-05 06:00:00", "2024-11-20 00:00:00")
    assert rows_of(feat.retention_of_drops(retention)) == rows_of(feat.retention_feature(silver_view(retention)))
    assert rows_of(feat.retention_of_drops(retention, *window)) == rows_of(
        feat.retention_feature(silver_view(retention), *window)
    )
    assert rows_of(feat.cost_spread_of_drops(cost)) == rows_of(feat.cost_spread_feature(silver_view(cost)))
