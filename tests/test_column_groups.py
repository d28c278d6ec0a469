"""Column groups against pandas, before and after saving."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tessera.functions import keyed_uniform
from tessera.operators.column_groups import FillAndScale
from tessera.operators.features import as_array
from tessera.plans.churn import CATEGORY_COLUMNS, customers, numeric_features, with_label
from tessera.plans.churn_models import encoded_forest_pipeline
from tessera.plans.churn_preparation import churn_feature_preparation, prepare_customers
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preparation_matches_pandas(spark, scale):
    df = customers(spark, data_root(scale))
    frame = df.withColumn("u", keyed_uniform("clientnum")).toPandas().set_index("clientnum")
    train, columns = frame[frame["u"] < 0.7], []
    for c in CATEGORY_COLUMNS:
        counts = train[c].dropna().value_counts()
        common = min(counts.index[counts == counts.max()])
        columns += [(frame[c].fillna(common) == v).astype(float) for v in sorted(set(train[c].fillna(common)))]
    for c in numeric_features(df):
        mean = train[c].astype(float).mean()
        spread = train[c].astype(float).fillna(mean).std(ddof=0)
        columns.append((frame[c].astype(float).fillna(mean) - mean) / spread if spread else frame["u"] * 0)
    want = dict(zip(frame.index, np.column_stack(columns), strict=True))
    found = churn_feature_preparation(spark, data_root(scale)).collect()
    assert len(found) == len(want)
    assert all(np.allclose(r.features, want[r.clientnum], atol=1.1e-6) for r in found)


def test_slots_are_named_and_columns_stay(spark, small, tmp_path):
    df = customers(spark, small)
    prepared = prepare_customers(df, str(tmp_path))
    assert prepared.drop("features").exceptAll(df).count() == 0 and prepared.columns == [*df.columns, "features"]
    slots = spark.read.parquet(str(tmp_path / "slots")).orderBy("position").collect()
    row = prepared.where("gender is not null and education_level is not null").first()
    assert len(slots) == len(row.features)
    assert all(row.features[s.position] == float(row[s.column] == s.value) for s in slots if s.value is not None)
    assert [s.column for s in slots if s.value is None] == numeric_features(df)


def test_reloaded_pipeline_gives_same_features(spark, small, tmp_path):
    df = with_label(customers(spark, small))
    numbers = numeric_features(df)
    df = df.withColumns({c: df[c].cast("double") for c in numbers})
    model = Pipeline(stages=encoded_forest_pipeline(numbers).getStages()[:2]).fit(df)
    model.write().save(str(tmp_path / "model"))
    before, after = (m.transform(df).select("clientnum", as_array("features").alias("f")) for m in (model, PipelineModel.load(str(tmp_path / "model"))))
    assert before.count() == df.count() and before.exceptAll(after).count() == 0


@pytest.mark.parametrize("ddof", [0, 1])
def test_scaling_matches_numpy(spark, ddof):
    values = [1.0, 4.0, None, 9.0, float("nan"), 2.0]
    df = spark.createDataFrame([(v, 3, None) for v in values], "x double, same int, none double")
    out = FillAndScale(inputCols=["x", "same", "none"], ddof=ddof).fit(df).transform(df).collect()
    filled = np.array([4.0 if v is None or np.isnan(v) else v for v in values])
    assert np.allclose([r.x_scaled for r in out], (filled - 4) / filled.std(ddof=ddof))
    assert {(r.same_scaled, r.none_scaled) for r in out} == {(0.0, 0.0)}
