"""Extra columns, also those named like an operator's own, and whole jobs.  All rows are made up for these tests."""

import os

import pytest

import corpus_pipeline
from tessera.llm import jobs, pieces
from tessera.llm.tables import carries_other_columns, hashed_sample

TEXTS = ["one two three four five six seven eight nine ten " * 3, None, "", "Licensed under the MIT License\n" * 3, "a b c"]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def labelled(frame):
    return frame.selectExpr("doc_id", "doc_id % 2 as quality")


def test_clashing_names_get_underscores(spark):
    @carries_other_columns("text")
    def measure(frame):
        return frame.selectExpr("*", "length(text) as size")

    frame = spark.createDataFrame([("abc", 1, 2, 3)], "text string, SIZE int, _size int, other int")
    found = measure(frame)
    assert found.columns == ["text", "__SIZE", "_size", "other", "size"] and tuple(found.first()) == ("abc", 1, 2, 3, 3)
    assert measure(frame.select("text")).columns == ["text", "size"]


def test_filtering_stages_keep_columns_of_any_name(spark, tiny):
    rows = [(i, "\n".join(f"line {i} {j} of a text about rivers and towns" for j in range(9)), "en", "s", 5, "k", "r") for i in range(6)]
    shared = "\n".join(f"a passage that all of them hold number {j}" for j in range(9))
    rows = [(i, f"{t}\n{shared}", *rest) for i, t, *rest in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, removed_words string")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, tiny)
    assert cut.schema.names == docs.schema.names
    found = {r.doc_id: r for r in cut.collect()}
    assert [shared in found[i].text for i in range(6)] == [True] + [False] * 5
    assert all(r.removed_words == "r" and r.n_chars == (len(r.text) if r.doc_id else 5) for r in found.values())
    good = corpus_pipeline.keep_good(spark, docs, tiny)
    assert good.columns == docs.columns and all(r.row_key == "k" for r in good.collect())


def test_held_out_documents_without_an_id_are_none(spark, odd):
    for job in (jobs.document_likelihood, jobs.document_quality):
        found = job(spark, odd)
        assert found.where("held_out is null").count() == 0
        assert found.where("doc_id is not null and held_out != (crc32(cast(doc_id as string)) % {} = {})".format(
            *((7, 2) if job is jobs.document_likelihood else (5, 0)))).count() == 0


def test_samples_are_bounded_and_repeatable(spark):
    frame = spark.range(30_000).selectExpr("id", "id % 7 as n")
    for most, size in ((2_000, 2_000), (20_000, 20_000), (50_000, 30_000)):
        taken = {r.id for r in hashed_sample(frame, "id", most).collect()}
        assert len(taken) == size and taken == {r.id for r in hashed_sample(frame.repartition(13), "id", most).collect()}
    # The bound on hashes changes nothing: a smaller sample is part of every larger one.
    assert {r.id for r in hashed_sample(frame, "id", 2_000).collect()} < {r.id for r in hashed_sample(frame, "id", 20_000).collect()}
