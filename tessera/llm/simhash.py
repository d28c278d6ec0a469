"""SimHash near-duplicate detection with an inverted index over positional bytes.

Fingerprints of eight bytes that differ in at most three bits share at least five bytes at
the same positions.  The index lists fingerprints under four positional bytes at a time.  Its
14 sets of four positions are those whose numbers cancel out under exclusive or: any three
differing positions leave one such set untouched, so every near pair meets in some list.
There the shared bytes of each pair are counted, and pairs with enough are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import carries_other_columns, per_text, stored
from tessera.llm.texts import Texts

MAX_BITS = 3
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Lists longer than this are searched by flipping bits, whose cost grows in proportion to the list.
LONG_LIST = 8192


def fingerprints(texts: Texts, width: int = 3) -> np.ndarray:
    """Fingerprint of each text from its shingles of ``width`` lower-case words, repeats included."""
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    for i in range(len(texts)):
        words = texts.text(i).lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = max(len(words) - width, 0)
        spans = zip(starts[:last + 1].tolist(), ends[min(width, len(words)) - 1:].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        counts = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


class Forest:
    """Disjoint sets over positions of an array, united many pairs at a time."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, of: np.ndarray) -> np.ndarray:
        found = self.parent[of]
        while (above := self.parent[found]).tobytes() != found.tobytes():
            found = above
        self.parent[of] = found
        return found

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.parent, np.maximum(ra, rb), np.minimum(ra, rb))


def _near(x: np.ndarray) -> np.ndarray:
    """Which differences leave enough whole bytes equal and have few enough bits."""
    shared = (x.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    near = shared >= 8 - MAX_BITS
    near[near] = np.bitwise_count(x[near]) <= MAX_BITS
    return near


def _flips(positions: tuple[int, ...]) -> list[np.uint64]:
    free = [8 * p + bit for p in range(8) if p not in positions for bit in range(8)]
    return [np.uint64(sum(1 << b for b in bits)) for n in range(1, MAX_BITS + 1) for bits in combinations(free, n)]


def list_links(keys: np.ndarray, prints: np.ndarray, long_list: int = LONG_LIST) -> tuple[np.ndarray, np.ndarray]:
    """Links that join near fingerprints under the same key, as few as keep them connected.

    Rows are sorted by key, then fingerprint, without repeats.  A key's top bits number its set
    of positions.
    """
    forest = Forest(len(keys))
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(firsts, len(keys)))
    for first, size in zip(firsts[sizes > long_list], sizes[sizes > long_list], strict=True):
        values = prints[first:first + size]
        for flip in _flips(POSITION_SETS[int(keys[first]) >> 32]):
            other = values ^ flip
            place = np.minimum(np.searchsorted(values, other), size - 1)
            hit = np.flatnonzero((values[place] == other) & (other > values))
            forest.unite(first + hit, first + place[hit])
    left = np.repeat(np.where(sizes > long_list, 0, sizes), sizes)
    left -= np.minimum(left, np.arange(len(keys)) - np.repeat(firsts, sizes))
    rows = np.flatnonzero(left > 1)
    step = 1
    while len(rows):
        near = rows[_near(prints[rows] ^ prints[rows + step])]
        forest.unite(near, near + step)
        step += 1
        rows = rows[left[rows] > step]
    roots = forest.roots(np.arange(len(keys)))
    tied = np.flatnonzero(roots != np.arange(len(keys)))
    return prints[tied], prints[roots[tied]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each key's list; a list that runs over several batches is put together first."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = list_links(keys, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last > 0 or held[-1][0][-1] != keys[0]):
            held.append((keys[:last], prints[:last]))
            yield links(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        elif last > 0:
            yield links(keys[:last], prints[:last])
        held.append((keys[last:], prints[last:]))
    if held:
        yield links(*map(np.concatenate, zip(*held, strict=True)))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the near values of the distinct long column ``fingerprint``."""
    def key(number: int, positions: tuple[int, ...]) -> str:
        parts = [f"shiftleft(shiftrightunsigned(fingerprint, {8 * p}) & 255L, {8 * i})" for i, p in enumerate(positions)]
        return " | ".join([f"{number << 32}L", *parts])

    listed = prints.select(F.explode(F.array(*(F.expr(key(*x)) for x in enumerate(POSITION_SETS)))).alias("key"),
                           "fingerprint", F.expr("fingerprint < 0").alias("high"))
    sort = listed.repartition("key").sortWithinPartitions("key", "high", "fingerprint")
    return sort.select("key", "fingerprint").mapInArrow(_scan, "a long, b long").distinct()


def _linked(documents: DataFrame, width: int, order: Column) -> tuple[DataFrame, DataFrame]:
    """Documents with ``fingerprint`` for ``text``, and each fingerprint's ``root`` and least ``order``."""
    marked = stored(per_text(documents, "text", "fingerprint long", lambda t: [fingerprints(t, width).view(np.int64)]),
                    "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "simhash")
    roots = connected_components(near_links(distinct), "simhash")
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return marked, stored(grouped.withColumn("root", F.coalesce("root", "fingerprint")), "simhash")


@carries_other_columns("doc_id", "text")
def near_duplicates(documents: DataFrame, width: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long) and ``component_id`` to documents; ``text`` is dropped.

    Documents are linked when their fingerprints differ in at most three bits.  component_id is
    the smallest ``doc_id`` reachable over links, the document's own included.  Texts without a
    word, null ones among them, have fingerprint zero and are linked like any other.  Null ids
    are never a component's id unless it has no other.
    """
    marked, grouped = _linked(documents, width, F.col("doc_id"))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(named, "root").select("fingerprint", "component_id"), "fingerprint")


@carries_other_columns("doc_id", "text")
def keep_first_of_each(documents: DataFrame, width: int = 3) -> DataFrame:
    """One document of each component: that of the smallest id, null ids last.

    Ids may be missing or shared by different texts; rows equal in id and text count as one.
    """
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    _, grouped = _linked(keyed.select("doc_id", "text", "_key"), width, order)
    firsts = grouped.groupBy("root").agg(F.min("least").alias("least")).select("least._key")
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(*documents.columns)
