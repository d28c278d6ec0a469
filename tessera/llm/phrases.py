"""Phrase collocations by dynamic itemset counting.

The texts are dealt to shards, which are scanned in turn, over and over.  Single words are counted
from the first scan on.  A longer phrase is counted from the first scan after both phrases that it
holds (without its last word, and without its first) have reached the threshold, and until every
shard was scanned once.  So lengths are counted side by side.

These scans count hashes, which are short enough to shuffle for every phrase.  A last scan takes
the phrases found frequent and counts them by their words, so the counts returned are exact.  Which
phrases have reached the threshold, and when, is kept in a table of bytes of fixed size.  Phrases
that share hashes or slots there by chance only make the scans count more phrases than needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.texts import Counter, Texts, blocks, mix, owners

#: Slots of the table of frequent phrases, one byte each, whatever the input.
SLOTS = 1 << 24
NEVER = 255
BLANK = np.isin(np.arange(256), [9, 32])
STOP = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
COUNTS = "lang string, phrase string, words int, n long"
_STEP = np.uint64(0xD1B54A32D192ED03)
#: The low bits of a code hold the scan from which on its phrase is counted, and its length.
KIND = 8
SLOT_BITS = (KIND, 36)


def _hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    text = next(blocks(strings, 1 << 40), None)
    return np.zeros(0, np.uint64) if text is None else text.hashes(text.offsets[:-1], text.offsets[1:])


def _reached(since: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The scan from which on each phrase counts as frequent."""
    one, two = (since[(codes >> np.uint64(by)) & np.uint64(len(since) - 1)] for by in SLOT_BITS)
    return np.maximum(one, two)


@dataclass
class Phrases:
    """The different phrases of one length in some texts, all made of frequent shorter ones."""

    codes: np.ndarray
    counts: np.ndarray
    begin: np.ndarray
    reached: np.ndarray
    lang: np.ndarray
    words: list[np.ndarray]


def count_phrases(texts: Texts, lang: np.ndarray, seeds: np.ndarray, since: np.ndarray, step: int,
                  longest: int) -> tuple[pa.Array, list[Phrases]]:
    """The words of the texts, and the phrases of each length that have parts frequent before ``step``."""
    texts = texts.lower()
    stop = STOP[texts.data]
    inside = ~(stop | BLANK[texts.data])
    starts, ends, firsts = texts.pieces(inside)
    n, out = len(starts), []
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    encoded = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(texts.data[inside])).dictionary_encode()
    word, names = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    text = owners(firsts)
    lang, piece, hashes = lang[text], np.cumsum(stop)[starts] + text, _hashes(names)

    at, ids, begin, base = np.arange(n), lang * len(names) + word, np.zeros(n, np.uint8), seeds[lang]
    for length in range(1, longest + 1):
        if not len(at):
            break
        found, kinds = pd.factorize(ids)
        one = np.zeros(len(kinds), np.int64)
        one[found] = np.arange(len(at))
        place = at[one]
        codes = mix(base[one] * _STEP + hashes[word[place + length - 1]])
        # A phrase that shares its slots with others may seem frequent before it is even counted.
        out.append(Phrases(codes, np.bincount(found), begin[one], np.maximum(_reached(since, codes), begin[one]), lang[place],
                           [word[place + i] for i in range(length)]))
        # Phrases that are one word longer, where both of their parts are frequent by now.
        reached = np.full(n + 1, NEVER, np.uint8)
        reached[at] = out[-1].reached[found]
        begin = np.maximum(reached[at], reached[at + 1])
        longer = np.flatnonzero((begin <= step) & (at + length < n))
        longer = longer[piece[at[longer]] == piece[at[longer] + length]]
        at, begin, base = at[longer], begin[longer], codes[found[longer]]
        ids = found[longer] * len(names) + word[at + length]
    return names, out


def _scan(batches: Iterator[pa.RecordBatch], since: np.ndarray, step: int, longest: int) -> Iterator[tuple]:
    """Languages, words and phrases of each block of texts."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        lang, seeds = langs.indices.to_numpy().astype(np.int64), _hashes(langs.dictionary)
        for block in blocks(batch.column(1)):
            yield langs.dictionary, *count_phrases(block, lang[block.first:block.first + len(block)], seeds, since, step, longest)


def frequent_phrases(documents: DataFrame, threshold: int, longest: int, shards: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases found ``threshold`` times; words = 0: all words of the language."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))

    since, ending = np.full(SLOTS, NEVER, np.uint8), np.zeros(SLOTS, bool)
    slot = F.explode(F.array(*(F.shiftrightunsigned("code", by).bitwiseAND(SLOTS - 1) + 1 for by in SLOT_BITS)))
    begun = F.shiftright(F.col("code").bitwiseAND((1 << KIND) - 1), 3)
    # Each scan leaves so much off the counts that it hands on, so rare phrases, which are most, are not
    # shuffled again.  What may be missing is added before a count is compared with the threshold: phrases
    # up to a tenth below it can seem frequent, but none that is frequent gets lost.
    spare = threshold // (10 * max(1, shards - 1))
    counted, step, latest = None, 0, 0
    while step < latest + shards:
        known = spark.sparkContext.broadcast(since)

        def count(batches: Iterator[pa.RecordBatch], known=known, step=step) -> Iterator[pa.RecordBatch]:
            counter = Counter(1_000_000)
            for _, _, found in _scan(batches, known.value, step, longest):
                for length, phrases in enumerate(found, 1):
                    due = step < phrases.begin.astype(int) + shards
                    kind = phrases.begin[due].astype(np.uint64) * np.uint64(8) + np.uint64(length)
                    counter.add((phrases.codes[due] >> np.uint64(KIND) << np.uint64(KIND)) | kind, phrases.counts[due])
                if part := counter.take():
                    yield pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], ["code", "n"])
            if part := counter.take(all_of_them=True):
                yield pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], ["code", "n"])

        new = texts.where(shard == step % shards).mapInArrow(count, "code long, n long")
        counted = stored((new if counted is None else new.unionByName(counted)).groupBy("code").agg(F.sum("n").alias("n")),
                         "phrase-counts")
        known.destroy()
        step += 1
        most = F.col("n") + spare * (step - 1 - begun)
        for extend in (True, False):
            length = F.col("code").bitwiseAND(7)
            bits = np.zeros(SLOTS // 8, np.uint8)
            for row in (counted.where((most >= threshold) & ((length < longest) == extend)).select(slot.alias("slot"))
                        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()):
                bits[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
            slots = np.unpackbits(bits, bitorder="little").view(bool)
            if not extend:
                ending |= slots
            elif (new_slots := slots & (since == NEVER)).any():
                since[new_slots] = latest = step
        counted = counted.where((begun + shards > step) & (F.col("n") > spare)).withColumn("n", F.col("n") - spare)

    # The longest phrases start no others, so only the last scan needs them.
    since[ending & (since == NEVER)] = step
    known = spark.sparkContext.broadcast(since)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, found in _scan(batches, known.value, NEVER - 1, longest):
            for length, phrases in enumerate(found, 1):
                if length == 1:
                    size = np.bincount(phrases.lang, phrases.counts, len(langs)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)),
                                                      pa.array(size)], ["lang", "phrase", "words", "n"])
                due = np.flatnonzero(phrases.reached < NEVER)
                yield pa.RecordBatch.from_arrays([
                    langs.take(pa.array(phrases.lang[due])),
                    pc.binary_join_element_wise(*(words.take(pa.array(w[due])) for w in phrases.words), " "),
                    pa.array(np.full(len(due), length, np.int32)), pa.array(phrases.counts[due])], ["lang", "phrase", "words", "n"])

    return stored(texts.mapInArrow(name, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= threshold) | (F.col("words") == 0)), "phrases")


def best_phrases(documents: DataFrame, top: int = 2000, threshold: int = 30, longest: int = 4, shards: int = 2,
                 absorbed: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more than by chance.

    documents: ``text`` and ``lang``; other columns are not read, so their names do not matter.  The
    frame is read once for each scan, so store it first if it is costly to compute.  Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases have 2 to ``longest``
    words, stay within a piece and occur ``threshold`` times or more.  Cutting a phrase of count
    ``a`` in two parts of counts ``l`` and ``r`` scores floor(2000000 * a / (l + r)); the cut of
    lowest score counts, the first of equal ones.  A phrase goes if a longer one that holds it has
    at least ``absorbed`` percent of its count.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score, ranked by
    score, then count, then the phrase's bytes.  A null text counts as empty and a null language as
    ``und``.  Repeated rows count each time.  Without texts the result is empty.
    """
    if shards * longest >= 1 << (KIND - 3) or longest > 7:
        raise ValueError("too many shards or too long phrases")
    found = frequent_phrases(documents, threshold, longest, shards)
    sizes = found.where("words = 0 and n > 0").select("lang", F.col("n"))
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    first = F.expr("substring_index(phrase, ' ', words - 1)")
    last = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    # A phrase of two words more that holds this one is no more frequent than the one between them.
    longer = (phrases.where("words > 2").select("lang", F.explode(F.array(first, last)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("held")))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        f"held is null or 100 * cast(held as decimal(20)) < {absorbed} * cast(a as decimal(20))")

    cut = (own.select("lang", "phrase", "a", F.expr("explode(sequence(1, words - 1))").alias("k"))
           .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
           .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    count = lambda side, name: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cut.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)"))
    lowest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that no task gets a whole one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = lowest.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
