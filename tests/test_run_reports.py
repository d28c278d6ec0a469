import pytest

from tessera.plans import run_reports as rr
from tests.conftest import assert_same

CASES = [
    (rr.run_latest_metrics, rr.RUN_LATEST_METRICS_SQL),
    (rr.parent_run_rollup, rr.PARENT_RUN_ROLLUP_SQL),
    (rr.best_run_per_experiment, rr.BEST_RUN_PER_EXPERIMENT_SQL),
    (rr.network_loss_summary, rr.NETWORK_LOSS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root

    root = data_root(scale)
    assert_same(job(spark, root), sql, root)
