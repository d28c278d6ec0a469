import numpy as np
import pytest
from tessera.plans import churn_features as cf
from tests.conftest import assert_same, data_root

CASES = [
    (cf.churn_feature_vectors, cf.CHURN_FEATURE_VECTORS_SQL),
    (cf.churn_string_indexes, cf.CHURN_STRING_INDEXES_SQL),
    (cf.churn_one_hot, cf.CHURN_ONE_HOT_SQL),
    (cf.churn_impute_numeric, cf.CHURN_IMPUTE_NUMERIC_SQL),
    (cf.churn_impute_category, cf.CHURN_IMPUTE_CATEGORY_SQL),
    (cf.churn_standard_scale, cf.CHURN_STANDARD_SCALE_SQL),
    (cf.churn_minmax_scale, cf.CHURN_MINMAX_SCALE_SQL),
    (cf.churn_vector_indexing, cf.CHURN_VECTOR_INDEXING_SQL),
    (cf.churn_expanded_features, cf.CHURN_EXPANDED_FEATURES_SQL),
    (cf.churn_clean_stage, cf.CHURN_CLEAN_STAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_pca_matches_numpy(spark, small):
    got = {r["clientnum"]: r["pca"] for r in cf.churn_pca_projection(spark, small).collect()}
    rows = cf.churn_feature_vectors(spark, small).collect()
    x = np.array([r["features"] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:10]
    v = vecs[:, order]
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    want = x @ v
    have = np.array([got[r["clientnum"]] for r in rows])
    # components with well-separated eigenvalues must agree closely
    scale = np.abs(want).max(axis=0)
    assert np.allclose(have[:, :5] / scale[:5], want[:, :5] / scale[:5], atol=1e-6)


def test_feature_importance(spark, small):
    rows = cf.churn_feature_importance(spark, small).orderBy("rank").collect()
    assert len(rows) == 14
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert rows[0]["feature"] in ("total_trans_ct", "total_trans_amt", "total_revolving_bal")


def test_clean_stage_round_trip(spark, small, tmp_path):
    from tessera.operators.stages import DropAndLabel

    stage = cf.clean_stage()
    df = spark.read.parquet(f"{small}/card_holders.parquet")
    stage.write().save(str(tmp_path / "s"))
    again = DropAndLabel.load(str(tmp_path / "s"))
    assert again.transform(df).exceptAll(stage.transform(df)).count() == 0
    assert stage.transform(df).exceptAll(again.transform(df)).count() == 0
