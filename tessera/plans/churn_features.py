"""Feature preparation on churn customers: vectors, indexes, encodings, imputation,
scaling, projection, categorical slots, importances and a persistable cleaning stage."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import (
    as_array,
    assemble,
    expand_vector,
    fill_with,
    impute_fills,
    index_strings,
    index_vector,
    minmax_scale,
    one_hot,
    principal_directions,
    project,
    standard_scale,
)
from tessera.operators.stages import CategoryImputer, DropAndLabel
from tessera.plans.churn import (
    CATEGORY_COLUMNS,
    COMPLETE_SQL,
    KEY,
    LABEL_COLUMN,
    LABEL_SQL,
    LEAKING_COLUMNS,
    NUMERIC_FEATURES,
    POSITIVE_CLASS,
    churn_table,
    complete_rows,
    customers,
    labelled_customers,
    numeric_features,
    uniform_sql,
    with_label,
)
from tessera.session import work_dir

_FEATURE_LIST_SQL = ", ".join(f"{c}::DOUBLE" for c in NUMERIC_FEATURES)

CHURN_FEATURE_VECTORS_SQL = f"""
SELECT clientnum, {LABEL_SQL} AS label, [{_FEATURE_LIST_SQL}] AS features
FROM (SELECT DISTINCT * FROM card_holders) WHERE {COMPLETE_SQL}
"""


def _index_sql(col: str) -> str:
    return f"""
    {col}_ix AS (SELECT {col}, (row_number() OVER (ORDER BY n DESC, {col}) - 1)::DOUBLE AS ix,
                         count(*) OVER () AS m
                 FROM (SELECT {col}, count(*) AS n FROM c WHERE {col} IS NOT NULL GROUP BY {col}))"""


CHURN_STRING_INDEXES_SQL = "WITH c AS (SELECT DISTINCT * FROM card_holders), " + ",".join(
    _index_sql(col) for col in CATEGORY_COLUMNS) + """
SELECT c.clientnum, """ + ", ".join(
    f"coalesce((SELECT ix FROM {col}_ix x WHERE x.{col} = c.{col}), "
    f"(SELECT count(*) FROM {col}_ix)::DOUBLE) AS {col}_idx" for col in CATEGORY_COLUMNS) + """
FROM c
"""

CHURN_ONE_HOT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM card_holders), {_index_sql('income_category')}, {_index_sql('card_category')}
SELECT c.clientnum,
       list_transform(range(0, (SELECT max(m) - 1 FROM income_category_ix)::BIGINT),
                      lambda i: CASE WHEN i = a.ix THEN 1.0 ELSE 0.0 END) AS income_category_vec,
       list_transform(range(0, (SELECT max(m) - 1 FROM card_category_ix)::BIGINT),
                      lambda i: CASE WHEN i = b.ix THEN 1.0 ELSE 0.0 END) AS card_category_vec
FROM c JOIN income_category_ix a USING (income_category) JOIN card_category_ix b USING (card_category)
"""

_TRAIN_SQL = f"(SELECT DISTINCT * FROM card_holders WHERE {uniform_sql('clientnum')} < 0.7)"

CHURN_IMPUTE_NUMERIC_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM card_holders),
f AS (SELECT avg(customer_age) AS age_mean, quantile_disc(customer_age, 0.5)::DOUBLE AS age_median,
             avg(credit_limit) AS cl_mean, quantile_disc(credit_limit, 0.5) AS cl_median
      FROM {_TRAIN_SQL})
SELECT clientnum,
       coalesce(customer_age::DOUBLE, age_mean) AS customer_age_mean,
       coalesce(customer_age::DOUBLE, age_median) AS customer_age_median,
       coalesce(credit_limit, cl_mean) AS credit_limit_mean,
       coalesce(credit_limit, cl_median) AS credit_limit_median
FROM c, f
"""

CHURN_IMPUTE_CATEGORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM card_holders),
e AS (SELECT education_level AS v FROM {_TRAIN_SQL} WHERE education_level IS NOT NULL
      GROUP BY education_level ORDER BY count(*) DESC, education_level LIMIT 1),
m AS (SELECT marital_status AS v FROM {_TRAIN_SQL} WHERE marital_status IS NOT NULL
      GROUP BY marital_status ORDER BY count(*) DESC, marital_status LIMIT 1)
SELECT clientnum, coalesce(education_level, (SELECT v FROM e)) AS education_level,
       coalesce(marital_status, (SELECT v FROM m)) AS marital_status
FROM c
"""

CHURN_STANDARD_SCALE_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM card_holders) WHERE {COMPLETE_SQL}),
s AS (SELECT {", ".join(f"stddev_samp({x}) AS s{i}" for i, x in enumerate(NUMERIC_FEATURES))} FROM c)
SELECT clientnum, [{", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE {x} / s{i} END"
                               for i, x in enumerate(NUMERIC_FEATURES))}] AS scaled
FROM c, s
"""

CHURN_MINMAX_SCALE_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM card_holders) WHERE {COMPLETE_SQL}),
s AS (SELECT {", ".join(f"min({x})::DOUBLE AS lo{i}, max({x})::DOUBLE AS hi{i}"
                        for i, x in enumerate(NUMERIC_FEATURES))} FROM c)
SELECT clientnum, [{", ".join(f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE ({x} - lo{i}) / (hi{i} - lo{i}) END"
                               for i, x in enumerate(NUMERIC_FEATURES))}] AS scaled
FROM c, s
"""

CHURN_VECTOR_INDEXING_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM card_holders) WHERE {COMPLETE_SQL})
{" UNION ALL ".join(
    f"SELECT '{x}' AS feature, {i} AS position, count(DISTINCT {x}) AS n_distinct, "
    f"count(DISTINCT {x}) <= 20 AS categorical FROM c" for i, x in enumerate(NUMERIC_FEATURES))}
"""

CHURN_EXPANDED_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM card_holders)
           WHERE customer_age IS NOT NULL AND credit_limit IS NOT NULL AND NOT isnan(credit_limit)),
{_index_sql('card_category')}
SELECT clientnum, 0 AS position, 'customer_age' AS feature, customer_age::DOUBLE AS value FROM c
UNION ALL SELECT clientnum, 1, 'credit_limit', credit_limit FROM c
UNION ALL SELECT c.clientnum, (2 + s.ix)::INTEGER, 'card_category=' || s.card_category,
                 CASE WHEN c.card_category = s.card_category THEN 1.0 ELSE 0.0 END
FROM c, card_category_ix s WHERE s.ix < s.m - 1
"""

CHURN_CLEAN_STAGE_SQL = f"""
SELECT * EXCLUDE (naive_bayes_score_1, naive_bayes_score_2), {LABEL_SQL} AS label FROM card_holders
"""


def churn_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Complete customers' 14 numeric features as one vector, with the 0/1 label."""
    df = with_label(customers(spark, root))
    features = numeric_features(df)
    df = complete_rows(df, features)  # NaN counts as missing too
    vectors = assemble(features, "features", "skip").transform(df)
    return vectors.select(KEY, "label", as_array("features").alias("features"))


def churn_string_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Each category column mapped to its frequency rank (null after the last category)."""
    df = customers(spark, root)
    model = index_strings(CATEGORY_COLUMNS).fit(df)
    return model.transform(df).select(KEY, *[f"{c}_idx" for c in CATEGORY_COLUMNS])


def churn_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Income and card categories one-hot encoded with the last category dropped."""
    cols = ["income_category", "card_category"]
    df = customers(spark, root)
    model = Pipeline(stages=[index_strings(cols, unseen="error"),
                             one_hot([f"{c}_idx" for c in cols], suffix="_1hot")]).fit(df)
    out = model.transform(df)
    return out.select(KEY, *[as_array(f"{c}_idx_1hot").alias(f"{c}_vec") for c in cols])


def churn_impute_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Age and credit limit with gaps filled by the training mean and the training median."""
    df, _ = labelled_customers(spark, root, complete=False)
    train = df.filter(F.col("u") < 0.7)
    cols = ["customer_age", "credit_limit"]
    means = impute_fills(train, cols, "mean")
    medians = impute_fills(train, cols, "median")
    return df.select(KEY, *[e.alias(n) for n, e in {
        **fill_with(cols, means, "_mean"), **fill_with(cols, medians, "_median")}.items()]).select(
        KEY, "customer_age_mean", "customer_age_median", "credit_limit_mean", "credit_limit_median")


def churn_impute_category(spark: SparkSession, root: str) -> DataFrame:
    """Education level and marital status gaps filled with the most frequent training value."""
    df, _ = labelled_customers(spark, root, complete=False)
    cols = ["education_level", "marital_status"]
    model = CategoryImputer(inputCols=cols).fit(df.filter(F.col("u") < 0.7))
    return model.transform(df).select(KEY, *cols)


def _complete_customers(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    df = customers(spark, root)
    features = numeric_features(df)
    return complete_rows(df, features), features


def churn_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features divided by their sample standard deviation (not centred)."""
    df, features = _complete_customers(spark, root)
    model = Pipeline(stages=[assemble(features), standard_scale("features", "scaled")]).fit(df)
    return model.transform(df).select(KEY, as_array("scaled").alias("scaled"))


def churn_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features rescaled to [0, 1] by their range (0.5 for a constant feature)."""
    df, features = _complete_customers(spark, root)
    model = Pipeline(stages=[assemble(features), minmax_scale("features", "scaled")]).fit(df)
    return model.transform(df).select(KEY, as_array("scaled").alias("scaled"))


def churn_pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Raw numeric features projected on their top ten principal directions."""
    df, features = _complete_customers(spark, root)
    directions = principal_directions(assemble(features).transform(df), "features", 10)
    return df.select(KEY, project(features, directions).alias("pca"))


def churn_vector_indexing(spark: SparkSession, root: str) -> DataFrame:
    """Which feature slots have at most 20 distinct values and so count as categorical."""
    df, features = _complete_customers(spark, root)
    indexer = index_vector("features", "indexed", 20).fit(assemble(features).transform(df))
    categorical = set(indexer.categoryMaps)
    counts = df.agg(*[F.countDistinct(c).alias(c) for c in features]).first()
    rows = [(c, i, int(counts[c]), i in categorical) for i, c in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, position int, n_distinct long, categorical boolean")


def churn_expanded_features(spark: SparkSession, root: str) -> DataFrame:
    """An assembled vector (age, credit limit, one-hot card category) as named slot values."""
    df = customers(spark, root)
    df = complete_rows(df, ["customer_age", "credit_limit"])
    pipeline = Pipeline(stages=[
        index_strings(["card_category"], unseen="error"),
        one_hot(["card_category_idx"], suffix="_1hot"),
        assemble(["customer_age", "credit_limit", "card_category_idx_1hot"], "features", "error"),
    ]).fit(df)
    labels = pipeline.stages[0].labelsArray[0]
    names = ["customer_age", "credit_limit"] + [f"card_category={v}" for v in labels[:-1]]
    return expand_vector(pipeline.transform(df), KEY, "features", names)


def clean_stage() -> DropAndLabel:
    """The churn cleaning stage: drop the leaking scores (and a name that may be absent), add the label."""
    return DropAndLabel(dropCols=[*LEAKING_COLUMNS, "row_number_from_export"],
                        classCol=LABEL_COLUMN, positive=POSITIVE_CLASS, outputCol="label")


def churn_clean_stage(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row cleaned by a saved and reloaded cleaning stage."""
    path = work_dir(spark, "churn_clean_stage") + "/stage"
    clean_stage().write().save(path)
    return DropAndLabel.load(path).transform(churn_table(spark, root))


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by a 20-tree, depth-5 random forest's importances."""
    df, features = _complete_customers(spark, root)
    df = with_label(df)
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=42, labelCol="label",
                                    featuresCol="features")
    model = Pipeline(stages=[assemble(features), forest]).fit(df).stages[-1]
    importances = model.featureImportances.toArray()
    ranked = sorted(zip(features, importances), key=lambda t: (-t[1], t[0]))
    rows = [(name, float(imp), rank) for rank, (name, imp) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
