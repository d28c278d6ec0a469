from tessera.plans.segment_spend import SEGMENT_SPEND_REGRESSION_SQL, segment_spend_regression
from tests.conftest import assert_same


def test_matches_sql(spark, small):
    assert_same(segment_spend_regression(spark, small), SEGMENT_SPEND_REGRESSION_SQL, small, digits=4)


def test_known_answer(spark, small):
    row = segment_spend_regression(spark, small).filter("c_mktsegment = 'AUTOMOBILE'").first()
    assert row["n_test"] == 86
    assert round(row["rmse"], 2) == 400148.43
    assert round(row["r2"], 4) == 0.7894
