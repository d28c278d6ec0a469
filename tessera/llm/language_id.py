"""Language identification: a text gets the language of the nearest of several centroids each has.

Texts become vectors of byte n-grams, weighted by how rare these are (TF-IDF) and scaled to length
one.  The vectors of each language are clustered by direction, because prose, lists and code of one
language differ.  A text further from its centroid than nearly all texts learned there is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.tables import stored
from tessera.llm.texts import Texts, blocks

#: n-grams are counted in so many slots; those that share one count as the same.
SLOTS = 4096
#: Lower-case letters and bytes of other alphabets; the rest separates words.
LETTER = np.arange(256, dtype=np.uint32)
LETTER[65:91] += 32
LETTER[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def gram_counts(texts: Texts) -> np.ndarray:
    """For each text how often it has the n-grams of each slot, for n from 1 to 3."""
    data = LETTER[texts.data]
    text = np.repeat(np.arange(len(texts)) * SLOTS, np.diff(texts.offsets))
    total = np.zeros(len(texts) * SLOTS, np.int64)
    grams = np.zeros(len(data), np.uint32)
    for more in range(3):
        # The n-gram from each byte on, where it ends in the same text.
        grams = (grams[:len(data) - more] << np.uint32(8)) | data[more:]
        slot = ((grams + np.uint32(more)) * np.uint32(2654435761)) >> np.uint32(20)
        same = text[:len(text) - more] == text[more:]
        total += np.bincount(text[:len(text) - more][same] + slot[same], minlength=len(total))
    return total.reshape(len(texts), SLOTS)


def _counts(column: pa.Array, rows: int = 256) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of a column of texts in small parts, each with its first row."""
    for at in range(0, len(column), rows):
        for block in blocks(column.slice(at, rows)):
            yield at + block.first, gram_counts(block)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without n-grams has a zero vector."""
    x = np.log1p(counts).astype(np.float32) * weights
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)


@dataclass
class LanguageModel:
    """Weights of the n-grams, and for each centroid its language, direction and smallest usual cosine."""

    weights: np.ndarray
    langs: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text, and the cosine between them."""
        cosines = _vectors(counts, self.weights) @ self.centroids.T
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(best)), best].astype(float)


def _weights(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each slot, over all texts."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for _, counts in _counts(batch.column(0)):
                total += np.append((counts > 0).sum(0), len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS + 1), pa.int32()), pa.array(total)], ["slot", "n"])

    found = np.zeros(SLOTS + 1)
    for slot, n in texts.select("text").mapInArrow(frequencies, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        found[slot] = n
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1).astype(np.float32)


def fit_languages(known: DataFrame, per_language: int, clusters: int, rounds: int) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; see ``identify_languages``."""
    spark = known.sparkSession
    weights = _weights(known)
    sizes = known.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.join(F.broadcast(sizes), "lang").where(chance < F.col("share")).select("lang", "text").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, counts in _counts(batch.column(1)):
                rows = _vectors(counts, weights).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 ["lang", "vector"])

    # The sample is bounded, and so is what each of its few parts sends back.
    sample = stored(chosen.mapInArrow(vectors, "lang string, vector binary").repartition(8), "language-sample")
    names = [r["lang"] for r in sample.select("lang").distinct().orderBy("lang").collect()]
    langs = np.repeat(np.array(names, object), clusters)
    centroids = None

    def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        index = {name: i for i, name in enumerate(names)}
        total, cosines = np.zeros((len(langs), SLOTS)), np.zeros((len(langs), 3))
        for batch in batches:
            lang = np.array([index[v] for v in batch.column(0).to_pylist()], int)
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float16).reshape(-1, SLOTS).astype(np.float32)
            if centroids is None:
                # At first by the hash of the vector, so evenly but alike in every run.
                best, near = (np.abs(x[:, ::7].sum(1)) * 1e4).astype(int) % clusters, np.zeros(len(x))
            else:
                all_near = np.einsum("ij,ikj->ik", x, centroids.reshape(-1, clusters, SLOTS)[lang])
                best = all_near.argmax(1)
                near = all_near[np.arange(len(x)), best]
            mine = lang * clusters + best
            np.add.at(total, mine, x)
            np.add.at(cosines, mine, np.stack([np.ones(len(x)), near, near**2], 1))
        used = np.flatnonzero(cosines[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([total[i].tobytes() for i in used], pa.binary()),
                                          pa.array(list(cosines[used]), pa.list_(pa.float64()))], ["cluster", "total", "cosines"])

    for _ in range(rounds + 1):
        total, cosines = np.zeros((len(langs), SLOTS)), np.zeros((len(langs), 3))
        for row in sample.mapInArrow(lambda b, c=centroids: sums(b, c), "cluster int, total binary, cosines array<double>").collect():
            total[row["cluster"]] += np.frombuffer(row["total"])
            cosines[row["cluster"]] += row["cosines"]
        moved = (total / np.maximum(np.sqrt((total**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)
        centroids = moved if centroids is None else np.where(cosines[:, :1] > 0, moved, centroids)
    n, near, squares = np.maximum(cosines, [1, 0, 0]).T
    least = near / n - 4 * np.sqrt(np.maximum(squares / n - (near / n)**2, 0))
    return LanguageModel(weights, langs, centroids, least)


def identify_languages(documents: DataFrame, held_out: str = "false", per_language: int = 2048, clusters: int = 4,
                       rounds: int = 6) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    documents: ``doc_id``, ``text`` and ``lang``; other columns are not read, so their names do not
    matter.  The model learns from rows with a language for which the SQL condition ``held_out`` on
    ``doc_id`` is not true: n-gram weights from all of them, centroids from about ``per_language``
    texts of each language, chosen by hash, where repeated texts count once.  It holds ``clusters``
    vectors for each language.

    ``score`` is the cosine to the nearest centroid, from 0 to 1; ``rejected`` tells that it is
    unusually small there, so that the language may be none of those learned.  Texts that are null
    or have no letter are ``und`` with score 0, and rejected; so are all if there is nothing to learn
    from.  Repeated rows each return.
    """
    known = documents.where(f"lang is not null and text is not null and not coalesce({held_out}, false)")
    model = fit_languages(known.select("doc_id", "text", "lang"), per_language, clusters, rounds)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    out = StructType([documents.schema["doc_id"], *StructType.fromDDL("lang_pred string, score double, rejected boolean").fields])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            worded = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for at, counts in _counts(batch.column(1)):
                fits = worded[at:at + len(counts)] & bool(len(model.langs))
                best, near = model.predict(counts) if len(model.langs) else (np.zeros(len(counts), int), np.zeros(len(counts)))
                lang = [model.langs[b] if ok else "und" for b, ok in zip(best, fits, strict=True)]
                least = model.least[best] if len(model.langs) else near
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(counts)), pa.array(lang, pa.string()),
                     pa.array(np.where(fits, np.clip(near, 0, 1), 0)), pa.array(~fits | (near < least))], out.names)

    return documents.select("doc_id", "text").mapInArrow(predict, out)
