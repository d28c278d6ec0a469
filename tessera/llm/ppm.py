"""Language-model scores by prediction with partial matching over bytes.

Contexts of up to ``order`` bytes form a trie.  A context predicts the bytes seen after it and
keeps an escape share, estimated from how many different bytes followed, for the others; those
get the next shorter context's prediction with the bytes already seen excluded.  Every context seen in
training counts.  Frequent ones are scored in place by a trie of bounded size; what follows the others
is scored in a table, of which the frequent rows are looked up in place and the rest are joined.
A word model over exact counts serves as the baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import carries_other_columns, per_text, stored
from tessera.llm.texts import Counter, Texts, blocks, mix, span_sums

#: Byte that frames each text; it never occurs in UTF-8.
EDGE = 255
WORD, GRAM = 0, 1


@dataclass
class ContextTrie:
    """child[node, column of the older byte] leads to the longer context; the last node is a dead end.

    Each byte seen in training has a column of its own; all others share the last one.
    """

    order: int
    column: np.ndarray
    child: np.ndarray
    log10: np.ndarray

    def score(self, texts: Texts, rarer: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """Base-10 log probability of each text, its end included.

        rarer: gives the values of the places whose longest context the trie lacks, from the bytes that
        end there (as numbers) and the places' positions; without it shorter contexts predict them.
        """
        data, places, bounds = framed_bytes(texts, self.order)
        framed = self.column[data]
        node = np.zeros(len(places), np.int32)
        best, dead = node, len(self.child) - 1
        for back in range(1, self.order + 1):
            node = self.child[node, framed[places - back]]
            best = np.where(node == dead, best, node)
        values = self.log10[best, framed[places]].astype(float)
        if rarer:
            short = np.flatnonzero(node == dead)
            values[short] = rarer(grams_at(data, places[short], self.order), short)
        return span_sums(values, bounds)


class Known:
    """Values of 64-bit keys in hash tables; keys that lose their slot to another one go to the next table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        while len(keys):
            size = 1 << len(keys).bit_length()
            slots = self._slots(keys, len(self.tables), size)
            # Free slots hold a key that is only sought elsewhere.
            held, value = np.full(size, keys[0]), np.zeros(size)
            held[slots] = keys
            won = held[slots] == keys
            value[slots[won]] = values[won]
            self.tables.append((held, value))
            keys, values = keys[~won], values[~won]

    @staticmethod
    def _slots(keys: np.ndarray, number: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(number)) & np.uint64(size - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the keys, zero for unknown ones, and the positions of these."""
        values, left = np.zeros(len(keys)), np.arange(len(keys))
        for number, (held, value) in enumerate(self.tables):
            slots = self._slots(keys[left], number, len(held))
            hit = held[slots] == keys[left]
            values[left[hit]] = value[slots[hit]]
            left = left[~hit]
        return values, left


def framed_bytes(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with ``order`` edge bytes around each, the places to predict, and each text's first place."""
    n = len(texts)
    framed = np.full(len(texts.data) + (n + 1) * order, EDGE, np.uint8)
    bounds = texts.offsets + np.arange(n + 1)
    shift = np.repeat(np.arange(n), np.diff(bounds))
    places = np.arange(bounds[-1]) + (order - 1) * shift + order
    ends = np.zeros(len(places), bool)
    ends[bounds[1:] - 1] = True
    framed[places[~ends]] = texts.data
    return framed, places, bounds


def grams_at(framed: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """The byte at each place and the ``order`` before it as one number."""
    grams = np.zeros(len(places), np.uint64)
    for back in range(order, -1, -1):
        grams = (grams << np.uint64(8)) | framed[places - back]
    return grams


def count_tokens(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Partial counts of word hashes and of byte sequences one longer than the longest context.

    The batches hold texts and whether they teach; both sorts are counted apart.
    """
    counters = {(kind, teaches): Counter(1_000_000) for kind in (WORD, GRAM) for teaches in (True, False)}

    def taken(at_end: bool) -> Iterator[pa.RecordBatch]:
        for (kind, teaches), counter in counters.items():
            if part := counter.take(at_end):
                uses = pa.array(part[1].astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part[0]), kind, np.int32)), pa.array(part[0].view(np.int64)),
                    uses if teaches else pa.array(np.zeros(len(uses), np.int64)), uses], ["kind", "key", "n", "uses"])

    for batch in batches:
        for teaches in (True, False):
            for block in blocks(batch.column(0).filter(pc.equal(batch.column(1), teaches))):
                texts = block.lower()
                starts, ends, _ = texts.words()
                counters[WORD, teaches].add(texts.hashes(starts, ends))
                framed, places, _ = framed_bytes(texts, order)
                counters[GRAM, teaches].add(grams_at(framed, places, order))
        yield from taken(False)
    yield from taken(True)


def build_trie(rows: pd.DataFrame, order: int) -> ContextTrie:
    """Trie from counts ``n`` of ``symbol`` after ``context`` (its bytes as a number) of ``length`` bytes."""
    rows = rows.sort_values(["length", "context", "symbol"])
    symbols, counts = rows["symbol"].to_numpy(np.int64), rows["n"].to_numpy(float)
    used = np.unique(symbols)
    column = np.full(256, len(used), np.uint8)
    column[used] = np.arange(len(used))
    bytes_of = np.append(np.ones(len(used)), 256 - len(used))
    firsts = np.flatnonzero(~rows.duplicated(["length", "context"]).to_numpy())
    stops = np.append(firsts, len(rows))[1:]
    nodes = max(len(firsts), 1)
    child = np.full((nodes + 1, len(used) + 1), nodes, np.int32)
    prob = np.full((nodes, len(used) + 1), 1 / 256, np.float32)
    ids: dict[tuple[int, int], int] = {}
    keys = zip(rows["length"].to_numpy()[firsts].tolist(), rows["context"].to_numpy()[firsts].tolist(), strict=True)
    for node, ((length, context), first, stop) in enumerate(zip(keys, firsts, stops, strict=True)):
        ids[length, context] = node
        lower = prob[node]
        if length:
            parent = ids[length - 1, context & ((1 << (8 * (length - 1))) - 1)]
            child[parent, column[context >> (8 * (length - 1))]] = node
            lower = prob[parent]
        seen, n = column[symbols[first:stop]], counts[first:stop]
        left = lower * bytes_of
        left[seen] = 0
        rest = left.sum()
        kept = 0.5 if rest > 0 else 0
        prob[node] = lower * (kept * len(n) / n.sum() / (rest or 1))
        prob[node, seen] = (n - kept) / n.sum()
    return ContextTrie(order, column, child, np.log10(np.maximum(prob, 1e-30, out=prob), out=prob))


def count_contexts(grams: DataFrame, order: int) -> DataFrame:
    """Counts ``n`` of ``symbol`` after ``context``, for contexts of every ``length``, and ``uses`` in all texts."""
    def cut(column: str, n: str) -> str:
        return f"{column} & shiftrightunsigned(-1L, cast(64 - 8 * {n} as int))"

    lengths = grams.select(F.explode(F.array(*map(F.lit, range(order + 1)))).alias("length"), "key", "n", "uses")
    each = lengths.groupBy("length", F.expr(cut("key", "(length + 1)")).alias("gram")).agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    return stored(each.select("length", F.expr("shiftrightunsigned(gram, 8)").alias("context"),
                              F.expr("gram & 255").alias("symbol"), "n", "uses"), "context-counts")


def train_trie(each: DataFrame, order: int, least: float) -> ContextTrie:
    """Trie of the contexts that precede at least ``least`` bytes; ``score_rarer`` covers the others."""
    seen = each.drop("uses").where("n > 0")
    kept = seen.groupBy("length", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= least)
    return build_trie(seen.join(kept.drop("all"), ["length", "context"]).toPandas(), order)


def score_rarer(each: DataFrame, order: int, least: float) -> DataFrame:
    """Base-10 log probability ``value`` of the last byte of each ``key``, where the trie lacks its context.

    Has every sequence that occurs in any text, seen in training or not, and its ``uses``.
    """
    alike = Window.partitionBy("context")
    shorter = None
    for length in range(order + 1):
        level = each.where(f"length = {length}").drop("length")
        if shorter is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            suffix = F.expr(f"context & {(1 << (8 * (length - 1))) - 1}L").alias("context")
            level = (level.withColumn("suffix", suffix)
                     .join(shorter.select(F.col("context").alias("suffix"), "symbol", F.col("p").alias("lower")), ["suffix", "symbol"]))
        level = (level.withColumn("all", F.sum("n").over(alike))
                 .withColumn("different", F.sum(F.expr("int(n > 0)")).over(alike))
                 .withColumn("rest", 1 - F.sum(F.expr("if(n > 0, lower, 0D)")).over(alike)))
        shorter = level.withColumn("p", F.expr(
            "case when n > 0 then (n - 0.5D) / all when all > 0 then lower * 0.5D * different / all / greatest(rest, 1e-15D) else lower end"))
    return shorter.where(F.col("all") < least).select(
        F.expr("shiftleft(context, 8) | symbol").alias("key"), "uses", F.log10(F.greatest("p", F.lit(1e-30))).alias("value"))


@carries_other_columns("doc_id", "text")
def score_texts(documents: DataFrame, held_out: str = "false", order: int = 5,
                smallest_share: float = 2.0**-16, frequent_share: float = 2.0**-21) -> DataFrame:
    """Score whole texts with a byte model and a word model learned from the other documents.

    documents: ``doc_id``, ``text`` and any other columns, which stay but for ``text``.  held_out: an
    SQL condition on ``doc_id`` for rows that teach nothing.  Null texts count as empty.  Added:

    ``n_tokens`` words and one end; ``n_known`` those seen in training; ``train_tokens``;
    ``base_score``, the sum of log10((c + 1) / (train_tokens + distinct + 1)) over tokens seen c times;
    ``score``, the byte model's log10 probability of the text and its end.

    The shares only decide what tasks hold in memory, not the scores.  Contexts before at least
    ``smallest_share`` of the training bytes, at most ``order / smallest_share`` with 256 entries each,
    form a trie.  Of the other contexts' bytes, and of the words, those that make up at least
    ``frequent_share`` of all texts, at most ``1 / frequent_share`` each, are looked up in place; the
    others, each rare, are joined with their values.
    """
    spark = documents.sparkSession
    taught = documents.select("text", F.expr(f"coalesce(not ({held_out}), false)").alias("teaches"))
    counted = stored(taught.mapInArrow(lambda b: count_tokens(b, order), "kind int, key long, n long, uses long")
                     .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "token-counts")
    n_texts = taught.where("teaches").count()
    totals = {r["kind"]: r for r in counted.groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"), F.expr("count_if(n > 0)").alias("distinct")).collect()}
    n_words, distinct = (totals[WORD]["n"], totals[WORD]["distinct"]) if WORD in totals else (0, 0)
    train_tokens, below = n_words + n_texts, n_words + n_texts + distinct + (n_texts > 0) + 1

    least = smallest_share * totals[GRAM]["n"] if GRAM in totals else 0
    each = count_contexts(counted.where(f"kind = {GRAM}"), order)
    rarer = stored(score_rarer(each, order, least), "context-scores")
    words = counted.where(f"kind = {WORD}").select("key", "uses", F.log10(F.col("n") + 1).alias("value"))

    def frequent(values: DataFrame, kind: int) -> Known:
        bound = frequent_share * totals[kind]["uses"] if kind in totals else 0
        rows = values.where(F.col("uses") >= bound).select("key", "value").toPandas()
        return Known(rows["key"].to_numpy(np.int64).view(np.uint64), rows["value"].to_numpy(float))

    model = spark.sparkContext.broadcast((train_trie(each, order, least), frequent(rarer, GRAM), frequent(words, WORD)))

    def compute(block: Texts) -> list:
        trie, known_grams, known_words = model.value
        texts = block.lower()
        starts, ends, firsts = texts.words()
        hashes = texts.hashes(starts, ends)
        gains, rare_words = known_words.find(hashes)
        rare_grams, rare_places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def value_of(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
            nonlocal rare_grams, rare_places
            values, left = known_grams.find(grams)
            rare_grams, rare_places = grams[left], places[left]
            return values

        scores = trie.score(texts, value_of)
        lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), pa.array(keys.view(np.int64)))
                 for at, bounds, keys in ((rare_words, firsts, hashes[rare_words]),
                                          (rare_places, texts.offsets + np.arange(len(texts) + 1), rare_grams))]
        return [np.diff(firsts) + 1, span_sums(gains > 0, firsts) + (n_texts > 0),
                span_sums(gains, firsts) + np.log10(n_texts + 1), scores, *lists]

    scored = stored(per_text(
        documents, "text", "n_tokens long, _known long, _gain double, _score double, _words array<long>, _grams array<long>",
        compute).withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    asked = (scored.select("_row", F.lit(WORD).alias("kind"), F.explode("_words").alias("key"))
             .union(scored.select("_row", F.lit(GRAM).alias("kind"), F.explode("_grams").alias("key"))))
    values = (words.where("value > 0").select(F.lit(WORD).alias("kind"), "key", "value")
              .union(rarer.select(F.lit(GRAM).alias("kind"), "key", "value")))
    rare = asked.join(values, ["kind", "key"]).groupBy("_row").agg(
        F.expr(f"count_if(kind = {WORD})").alias("_more"), F.expr(f"sum(if(kind = {WORD}, value, 0D))").alias("_extra"),
        F.expr(f"sum(if(kind = {GRAM}, value, 0D))").alias("_rest"))
    return (scored.drop("_words", "_grams").join(rare, "_row", "left")
            .withColumn("n_known", F.expr("_known + coalesce(_more, 0)"))
            .withColumn("train_tokens", F.lit(train_tokens).cast("long"))
            .withColumn("base_score", F.expr(f"_gain + coalesce(_extra, 0) - n_tokens * log10({below}D)"))
            .withColumn("score", F.expr("_score + coalesce(_rest, 0)"))
            .drop("_row", "_known", "_gain", "_more", "_extra", "_score", "_rest"))
