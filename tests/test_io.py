import pytest

from tessera.plans.taxi_features import TAXI_FEATURE_TABLE_SQL, taxi_feature_table
from tessera.sources import read_parquet_merged
from tessera.sources.ingest import ingest_delimited
from tests.conftest import assert_same, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_taxi_feature_table(spark, scale):
    root = data_root(scale)
    assert_same(taxi_feature_table(spark, root), TAXI_FEATURE_TABLE_SQL, root)


def test_ingest_twice_appends(spark, tmp_path):
    src = tmp_path / "in.csv"
    # made-up rows for the test
    src.write_text("a;b;q\n1.5;x;7\n2.0;y;3\n")
    for _ in range(2):
        ingest_delimited(spark, str(src), str(tmp_path / "csv"), str(tmp_path / "pq"), sep=";")
    out = spark.read.parquet(str(tmp_path / "pq"))
    assert out.count() == 4
    assert dict(out.dtypes) == {"a": "double", "b": "string", "q": "int"}
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == 2
    assert all(p.name.endswith(".gz") for p in (tmp_path / "csv").glob("part-*"))


def test_merged_read(spark, tmp_path):
    spark.createDataFrame([(1, 2.0)], "k long, a double").write.parquet(str(tmp_path / "m"))
    spark.createDataFrame([(2, 3.0, 4.0)], "k long, a double, b double").write.parquet(str(tmp_path / "m" / "later"))
    rows = {r["k"]: r for r in read_parquet_merged(spark, str(tmp_path / "m")).collect()}
    assert rows[1]["b"] is None and rows[2]["b"] == 4.0
