"""Jobs that apply the operators to whole tables; each takes (spark, root) and returns a frame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    additive,
    language_id,
    licenses,
    line_chunks,
    mixing,
    outliers,
    phrases,
    pieces,
    ppm,
    prefix_forest,
    sharded_lloyd,
    simhash,
    url_filter,
)
from tessera.sources.tables import load


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth of ids."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"
    scored = additive.score_quality(load(spark, root, "documents").select("doc_id", "text"),
                                    load(spark, root, "labels"), held_out)
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = outliers.judge_quality(load(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(load(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of the ids."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 7 = 2, false)"
    scored = ppm.score_texts(load(spark, root, "documents").select("doc_id", "text"), held_out)
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and how many words went."""
    return line_chunks.remove_repeated_lines(load(spark, root, "documents").select("doc_id", "text"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes of every document."""
    mixed = mixing.copies_per_document(load(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", F.expr("size * copies").alias("taken"))


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document; model: a SentencePiece file, else that in TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(load(spark, root, "documents").select("doc_id", "text"), path)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return licenses.scan_licenses(load(spark, root, "documents").select("doc_id", "text"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by trees that learned from unwanted words in hosts."""
    pages = load(spark, root, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.label_by_host_words(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "probability")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = load(spark, root, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after ten rounds of exact k-means with eight clusters."""
    return sharded_lloyd.cluster_vectors(load(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"
    found = language_id.identify_languages(load(spark, root, "documents"), held_out)
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score", "rejected")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most."""
    return phrases.best_phrases(load(spark, root, "documents"))
