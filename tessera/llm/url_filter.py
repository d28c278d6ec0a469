"""URL filter: host and path rules, and boosted trees on lexical features for all other URLs."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.tables import carries_other_columns, hashed_sample

#: Words in host names that mark unwanted sites: gambling, adult content, medicine offers, ads, spam.
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "xxx")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL column; both empty for null or without ``://``."""
    rest = F.expr(f"substring({url}, nullif(locate('://', {url}), 0) + 3)")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a domain above it, and the path's start."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(rule), rule) for rule in ordered), F.lit(None).cast("string"))


@F.pandas_udf(DoubleType())
def entropy(names: pd.Series) -> pd.Series:
    """Bits per character by the characters' shares in each name; equal names are counted once."""
    def bits(name: str) -> float:
        return sum(n / len(name) * math.log2(len(name) / n) for n in Counter(name).values())

    return names.map({name: bits(name) for name in names.unique()}).astype(float)


def lexical_features(frame: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numbers that describe the spelling of ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    values = {
        "length": F.length(url), "host_length": F.length("host"), "depth": count(F.col("path"), "/[^/]"),
        "labels": count(F.col("host"), r"[^.]+"), "digits": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digits": count(F.col("host"), "[0-9]"), "hyphens": count(F.col("host"), "-"),
        "parameters": count(url, "[?&][^?&#]"), "entropy": entropy("host"),
        "longest_label": F.array_max(F.transform(F.split("host", r"\."), F.length)),
    }
    return frame.withColumns({f"f_{k}": v.cast("double") for k, v in values.items()}), [f"f_{k}" for k in values]


@carries_other_columns("url")
def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], trees: int = 15, depth: int = 3,
               max_training_rows: int = 50_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``probability`` (of being unwanted) and ``verdict`` to pages.

    pages: ``url`` and any other columns, which stay.  labelled: ``url`` and ``unwanted`` (0 or 1).
    rules: ``host/path`` to ``block`` or ``allow``; the longest that fits decides, else the trees do.
    At most ``max_training_rows`` labelled URLs, those of smallest hash, train the trees.  A URL's
    suffix counts by the share of unwanted ones among all labelled URLs under it.  If the labels have fewer than
    two classes, URLs without a rule get that class, or ``allow`` without labels.
    """
    host, path = host_and_path("url")
    every = labelled.select("url", F.col("unwanted").cast("double").alias("label")).dropna().distinct()
    known = hashed_sample(every, "url", max_training_rows)
    known = known.withColumns({"host": host, "path": path}).cache()
    suffix = F.substring_index("host", ".", -1)
    classes = [r[0] for r in known.select("label").distinct().collect()]
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if len(classes) < 2:
        scored = pages.withColumn("probability", F.lit(float(classes[0]) if classes else 0.0))
    else:
        suffixes = F.broadcast(every.withColumn("host", host).groupBy(suffix.alias("suffix")).agg(
            ((F.sum("label") + 1) / (F.count("*") + 2)).alias("f_suffix"))).cache()

        def prepared(frame: DataFrame) -> DataFrame:
            full, names = lexical_features(frame.withColumn("suffix", suffix).join(suffixes, "suffix", "left"))
            full = full.fillna(0.5, "f_suffix").fillna(0.0, names)
            return VectorAssembler(inputCols=[*names, "f_suffix"], outputCol="features").transform(full)

        training = prepared(known).select("features", "label").cache()
        model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=7).fit(training)
        training.unpersist()
        scored = model.transform(prepared(pages)).withColumn("probability", vector_to_array("probability")[1])
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("probability") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).select(*pages.columns, "probability", "verdict")


def label_by_host_words(pages: DataFrame, words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Labelled URLs: ``unwanted`` is 1 where a part of the host, split at dots and hyphens, is in ``words``."""
    host, _ = host_and_path("url")
    parts = F.split(host, r"[.\-]")
    return pages.select("url", F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("int").alias("unwanted"))
