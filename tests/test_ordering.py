"""Running totals over ranges of the ordering, against a plain sum over all rows."""

import math

import pytest

from tessera.operators.ordering import running_total


def place(key: float | None, descending: bool) -> tuple:
    """Sort key: nulls first, NaN last."""
    if key is None:
        return (0, 0.0)
    return (2, 0.0) if math.isnan(key) else (1, -key if descending else key)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("n_buckets", [2, 7, 300])
def test_running_total_with_ties_and_odd_keys(spark, descending, n_buckets):
    keys = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -0.0, 0.0] + [float(i * i % 41 - 20) for i in range(150)]
    rows = [(i, key, None if i % 50 == 3 else i % 9, "ab"[i % 2]) for i, key in enumerate(keys)]
    frame = spark.createDataFrame(rows, "id int, key double, n int, part string")
    for parts in ([], ["part"]):
        found = {r.id: r.cum_n for r in running_total(frame, "key", ["n"], parts, descending, n_buckets).collect()}
        assert found == {
            i: sum(n or 0 for _, other, n, p in rows
                   if (not parts or p == part) and place(other, descending) <= place(key, descending))
            for i, key, _, part in rows}


def test_rows_are_not_compared_with_every_edge(spark):
    frame = spark.range(5000).selectExpr("id", "1 as n")

    def plan(n_buckets: int) -> str:
        return running_total(frame, "id", ["n"], n_buckets=n_buckets)._jdf.queryExecution().optimizedPlan().toString()

    assert len(plan(400)) < 1.2 * len(plan(4))


def test_running_total_of_no_rows_and_of_one_value(spark):
    frame = spark.createDataFrame([(1.5, 2)] * 30, "key double, n int")
    assert {r.cum_n for r in running_total(frame, "key", ["n"]).collect()} == {60}
    assert running_total(frame.limit(0), "key", ["n"]).collect() == []
