import pytest

from tessera.plans import churn_profile as cp
from tests.conftest import assert_same

CASES = [
    (cp.marital_status_counts, cp.MARITAL_STATUS_COUNTS_SQL),
    (cp.marital_status_age_profile, cp.MARITAL_STATUS_AGE_PROFILE_SQL),
    (cp.dependents_by_gender_age, cp.DEPENDENTS_BY_GENDER_AGE_SQL),
    (cp.mean_customer_age, cp.MEAN_CUSTOMER_AGE_SQL),
    (cp.attrition_flag_values, cp.ATTRITION_FLAG_VALUES_SQL),
    (cp.age_minus_education_mean, cp.AGE_MINUS_EDUCATION_MEAN_SQL),
    (cp.college_customers_filter, cp.COLLEGE_CUSTOMERS_FILTER_SQL),
    (cp.churn_categorical_columns, cp.CHURN_CATEGORICAL_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), sql, small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_centred_ages_sum_to_zero(spark, small):
    df = cp.age_minus_education_mean(spark, small)
    sums = df.groupBy("education_level").agg({"Age_minus_AvgAge": "sum"}).collect()
    assert all(abs(r[1] or 0.0) < 1e-6 for r in sums)
