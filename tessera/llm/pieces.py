"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search finds the pieces of highest total score.  It keeps only the last positions that a
piece can still reach back to, and commits ids as soon as every surviving path runs through one
boundary, so memory does not grow with the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.llm.tables import carries_other_columns

SPACE = "▁"
#: Stretches up to this length are remembered with their ids, at most so many per process.
REMEMBERED_LENGTH, REMEMBERED = 64, 400_000


@dataclass
class Vocabulary:
    """Pieces of a model: text to (score, id), the same with all beginnings of pieces, and texts by id."""

    scores: dict[str, tuple[float, int]]
    begun: dict[str, tuple[float, int]]
    byte_ids: list[int] | None
    unknown: int
    texts: list[bytes]
    longest: int
    penalty: float
    prefix: bool


def load_vocabulary(spark: SparkSession, path: str, prefix: bool = True) -> Vocabulary:
    """Read a SentencePiece model file, from any store that Spark reads.

    A unigram model's scores are log probabilities.  A merge model's scores only number its pieces,
    most frequent first; there the log probability is taken to fall with the rank (Zipf's law).
    prefix: whether texts are encoded with a blank in front.
    """
    from sentencepiece import SentencePieceProcessor

    content = spark.read.format("binaryFile").load(path).select("content").first()[0]
    model = SentencePieceProcessor(model_proto=bytes(content))
    ids = range(model.get_piece_size())
    names, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = all(scores[i] == int(scores[i]) for i in plain)
    value = {i: -math.log(2.0 - scores[i]) if ranked else scores[i] for i in plain}
    if ranked:
        total = math.log(sum(math.exp(v) for v in value.values()))
        value = {i: v - total for i, v in value.items()}
    byte_ids = [i for i in ids if model.is_byte(i)]
    texts = [b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in ids]
    for i in byte_ids:
        texts[i] = bytes([int(names[i][1:-1], 16)])
    scored = {names[i]: (value[i], i) for i in plain}
    begun = {name[:end]: (-math.inf, -1) for name in scored for end in range(1, len(name))} | scored
    return Vocabulary(scored, begun, byte_ids if len(byte_ids) == 256 else None,
                      model.unk_id(), texts, max((len(names[i]) for i in plain), default=1),
                      min(value.values(), default=0.0) - 10, prefix)


def best_paths(text: str, vocabulary: Vocabulary) -> tuple[list[int], list[int]]:
    """For each boundary of ``text`` where its best path's last piece starts, and that piece's id.

    The id is -1 for a character without a piece.  Among equal totals the longest last piece wins.
    """
    get, penalty, size = vocabulary.begun.get, vocabulary.penalty, len(text)
    totals, origin, ids = [-math.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
    totals[0] = 0.0
    for start in range(size):
        base, end = totals[start], start + 1
        found = get(text[start:end])
        if (found is None or found[1] < 0) and base + penalty > totals[end]:
            totals[end], origin[end], ids[end] = base + penalty, start, -1
        while found is not None:
            total = base + found[0]
            if total > totals[end]:
                totals[end], origin[end], ids[end] = total, start, found[1]
            if end == size:
                break
            end += 1
            found = get(text[start:end])
    return origin, ids


def best_pieces(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the best segmentation of ``text``, yielded as soon as they are certain.

    A path into the text after the window has a boundary among the window's last positions, as
    many as the longest piece has characters.  Where the best paths to all of these meet, the
    pieces before are final, and the window moves on.  A character without a piece becomes its
    UTF-8 bytes, or the unknown id if the model has no byte pieces.
    """
    longest, done = vocabulary.longest, 0
    width = 4 * longest
    while done < len(text):
        window = text[done:done + width]
        origin, ids = best_paths(window, vocabulary)
        stop = len(window)
        if done + stop < len(text):
            live = set(range(stop - longest + 1, stop + 1))
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(origin[last])
            stop = live.pop()
            if not stop:
                width *= 2
                continue
        path, at = [], stop
        while at:
            path.append(at)
            at = origin[at]
        for at in reversed(path):
            if ids[at] >= 0:
                yield ids[at]
            elif vocabulary.byte_ids:
                yield from (vocabulary.byte_ids[b] for b in window[at - 1].encode())
            else:
                yield vocabulary.unknown
        done, width = done + stop, 4 * longest


class Encoder:
    """Encodes texts stretch by stretch; equal stretches are searched once.

    If no piece spans the start of a blank after another character, nor a line feed, all paths
    meet there, so the stretches between are independent.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        parted = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in vocabulary.scores)
        self.split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if parted else r"(?s).+").findall
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, ids = self.known, []
        for stretch in self.split((SPACE if self.vocabulary.prefix else "") + text.replace(" ", SPACE)):
            found = known.get(stretch)
            if found is None:
                found = tuple(best_pieces(stretch, self.vocabulary))
                if len(stretch) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[stretch] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.vocabulary.texts.__getitem__, ids))
        return (data[1:] if self.vocabulary.prefix and data[:1] == b" " else data).decode("utf-8", "replace")


@carries_other_columns("text")
def encode_texts(documents: DataFrame, path: str, prefix: bool = True) -> DataFrame:
    """Replace ``text`` by ``ids`` (array<int>), ``n_pieces`` and ``restored``.

    restored: whether decoding the ids gives the text again.  It is false only where the text holds
    the blank symbol U+2581 itself, or unknown characters of a model without byte pieces.  Null
    and empty texts have no ids.  Other columns stay.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(load_vocabulary(spark, path, prefix))
    rest = [f for f in documents.schema.fields if f.name != "text"]
    schema = StructType([*rest, *StructType.fromDDL("ids array<int>, n_pieces int, restored boolean").fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            at = batch.schema.names.index("text")
            others = [c for i, c in enumerate(batch.columns) if i != at]
            for first in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch.column(at).slice(first, 256).to_pylist()]
                ids = [encoder.encode(t) for t in texts]
                counts = np.array([len(i) for i in ids], np.int32)
                flat = np.concatenate([np.array(i, np.int32) for i in ids])
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(first, 256) for c in others),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(flat)),
                    pa.array(counts), pa.array([encoder.decode(i) == t for i, t in zip(ids, texts, strict=True)])], names)

    return documents.mapInArrow(run, schema)


@carries_other_columns("ids")
def decode_ids(encoded: DataFrame, path: str, prefix: bool = True) -> DataFrame:
    """Replace ``ids`` (array<int>; null counts as empty) by the ``text`` they stand for."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(load_vocabulary(spark, path, prefix))
    rest = [f for f in encoded.schema.fields if f.name != "ids"]
    schema = StructType([*rest, *StructType.fromDDL("text string").fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            at = batch.schema.names.index("ids")
            others = [c for i, c in enumerate(batch.columns) if i != at]
            texts = [encoder.decode(i or []) for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, schema)
