"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus in stages.

``run(spark, root)`` reads ``<root>/documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and ``<root>/labels.parquet``.  Every stage takes what the one before kept and is
written to the shared work folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.additive import keep_good_texts
from tessera.llm.line_chunks import remove_repeated_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.pieces import encode_texts
from tessera.llm.simhash import keep_first_of_each
from tessera.llm.tables import free_name, stored
from tessera.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    return keep_good_texts(docs, load(spark, root, "labels"), 0.3)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of lines that earlier ones hold; those left without a word go."""
    removed = free_name(docs, "removed_words")
    cut = remove_repeated_lines(docs).toDF(*docs.columns, removed)
    cut = cut.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id."""
    return keep_first_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources with weights 1, 2, 3 in turn takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
