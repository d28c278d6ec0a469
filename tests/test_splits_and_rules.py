import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators.split import content_key, exact_split
from tessera.plans import churn_rules as cr
from tessera.plans import customer_splits as cs
from tests.conftest import assert_same

CASES = [
    (cs.customer_train_test_split, cs.CUSTOMER_TRAIN_TEST_SPLIT_SQL),
    (cs.customer_exact_holdout, cs.CUSTOMER_EXACT_HOLDOUT_SQL),
    (cs.customer_sample, cs.CUSTOMER_SAMPLE_SQL),
    (cs.customer_stratified_folds, cs.CUSTOMER_STRATIFIED_FOLDS_SQL),
    (cs.churn_undersample, cs.CHURN_UNDERSAMPLE_SQL),
    (cr.churn_rule_confusion, cr.CHURN_RULE_CONFUSION_SQL),
    (cr.churn_rule_scores, cr.CHURN_RULE_SCORES_SQL),
    (cr.churn_rule_report, cr.CHURN_RULE_REPORT_SQL),
    (cr.churn_rule_threshold_curve, cr.CHURN_RULE_THRESHOLD_CURVE_SQL),
    (cr.churn_rule_auc, cr.CHURN_RULE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), sql, small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_folds_balanced(spark, small):
    df = cs.customer_stratified_folds(spark, small)
    sizes = df.groupBy("label", "fold").count().collect()
    for label in {r["label"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["label"] == label]
        assert max(counts) - min(counts) <= 1


def test_metrics_agree_with_mllib(spark, small):
    df = cr.ruled_customers(spark, small)
    scores = cr.churn_rule_scores(spark, small).first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert abs(scores["accuracy"] - acc) < 1e-9
    assert abs(scores["weighted_f1"] - f1) < 1e-9
    areas = cr.churn_rule_auc(spark, small).first()
    for col, metric in [("score", "areaUnderROC"), ("score", "areaUnderPR")]:
        ev = BinaryClassificationEvaluator(rawPredictionCol=col, metricName=metric, numBins=0)
        got = areas["roc_auc_score"] if metric == "areaUnderROC" else areas["pr_auc_score"]
        assert abs(ev.evaluate(df) - got) < 1e-9


def test_keys_of_repeated_rows_are_dealt_out(spark):
    rows = [(1, None)] * 5000 + [(2, "x")] * 3 + [(i, "y") for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = content_key(df, "k", copies_per_task=100)
        sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 4 and max(sizes) < 0.4 * len(rows)
    assert keyed.drop("k").exceptAll(df).count() == 0 and keyed.select("k").distinct().count() == len(rows)
    again = content_key(df.repartition(5), "k")
    assert again.exceptAll(keyed).count() == 0
    assert sorted(int(r.k.split(":")[1]) for r in keyed.where("a = 2 and b = 'x'").collect()) == [1, 2, 3]
    split = exact_split(keyed, "k", 0.2)
    assert split.where("split = 'test'").count() == -(-len(rows) // 5)
