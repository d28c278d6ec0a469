"""Mixing sources to target weights by pivotal dependent rounding.

Each document should be taken ``target / source size`` times.  These fractions are rounded in pairs
that trade words until one of the two is whole, so that a source's words still add up and every
document keeps its own expected number.  A document too long for single partners trades with all
shorter ones together.  Groups of bounded size do this apart and leave one document open at most; a
tree of further groups settles those.  The last one of a source is rounded alone; it is a short one,
unless a few documents hold most of the source.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tessera.llm.tables import free_name, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: A document is taken at most so many times.
MOST = 3
GROUP_ROWS = 2_000
FAN_IN = 256
#: Shorter documents must be able to make up for an open one so many times over.
SPARE = 3
#: Copies of a row that one task writes.
RANGE = 1_000


def share_out(sizes: dict[str | None, int], weights: Iterable[int] = (1, 2, 3)) -> dict[str | None, float]:
    """Target words per source: all words by weight, none above MOST times its source's size.

    Sources in code-point order, null last, take the weights in turn.  What a capped source leaves
    is shared by weight among the others until none is above its cap.
    """
    cycle = list(weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_, left = set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total > MOST * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(MOST * sizes[s])
            open_.remove(s)
        left -= sum(targets[s] for s in full)
    return targets


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Make all ``rate`` values whole but one at most; ``rate * size`` keeps its sum.

    From the longest document on, an open one trades words with the next, in the direction that
    chance picks.  The directions' odds leave the expected rate of both as it was.  Once the shorter
    ones could soon no longer make up for it, it trades with all of them together: their rates move
    by the same share of the way to 0 or to MOST.
    """
    group = group.sort_values(["size", "row_key", "copy"], ascending=[False, True, True])
    rates, sizes = group["rate"].tolist(), group["size"].tolist()
    words = np.append(np.cumsum(group["size"].to_numpy(float)[::-1])[::-1], 0).tolist()
    mass = np.append(np.cumsum((group["rate"] * group["size"]).to_numpy(float)[::-1])[::-1], 0).tolist()
    # The rates of all documents not reached yet are ``slope * rate + base``.
    slope, base, held = 1.0, 0.0, None

    def whole(i: int) -> bool:
        near = round(rates[i])
        if abs(rates[i] - near) * sizes[i] < 1e-6:
            rates[i] = float(near)
        return rates[i] == near

    for i, chance in enumerate(group["chance"].tolist()):
        if held is not None:
            size, low = sizes[held], math.floor(rates[held])
            more, less = (low + 1 - rates[held]) * size, (rates[held] - low) * size
            after = slope * mass[i + 1] + base * words[i + 1]
            if SPARE * (more + sizes[i]) > after or SPARE * (less + sizes[i]) > MOST * words[i + 1] - after:
                give = max(slope * mass[i] + base * words[i], 0.0)
                take = max(MOST * words[i] - give, 0.0)
                up, down = min(more, give), min(less, take)
                if chance * (up + down) < down:
                    share = 1 - up / give if give else 1.0
                    rates[held], slope, base = rates[held] + up / size, slope * share, base * share
                else:
                    share = 1 - down / take if take else 1.0
                    rates[held], slope, base = rates[held] - down / size, slope * share, MOST - (MOST - base) * share
                if whole(held):
                    held = None
        rates[i] = min(max(slope * rates[i] + base, 0.0), float(MOST))
        if whole(i):
            continue
        if held is None:
            held = i
            continue
        low, floor = math.floor(rates[held]), math.floor(rates[i])
        up = min((low + 1 - rates[held]) * sizes[held], (rates[i] - floor) * sizes[i])
        down = min((rates[held] - low) * sizes[held], (floor + 1 - rates[i]) * sizes[i])
        moved = up if (chance * 1024) % 1 * (up + down) < down else -down
        rates[held] += moved / sizes[held]
        rates[i] -= moved / sizes[i]
        if whole(held):
            held = None if whole(i) else i
        else:
            whole(i)
    return group.assign(rate=rates, done=[r == int(r) for r in rates])


def copies_per_document(documents: DataFrame, weights: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document.

    documents: ``doc_id``, ``source``, ``text``; other columns only tell rows apart.  Returns one row
    per row: ``row_key`` (hash of the row), ``copy`` (its number among equal rows), ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to 3).  Equal rows are rounded
    one by one.  Texts without a word, null ones too, are taken 0 times.  Reruns give the same result.
    """
    spark = documents.sparkSession
    sized = stored(
        documents.select(row_key(documents).alias("row_key"), "doc_id", "source",
                         F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
        .groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum(F.expr("size * rows")).alias("words"), F.sum("rows").alias("n")).collect()
    targets = share_out({r["source"]: r["words"] for r in sources}, weights)
    plan = spark.createDataFrame(
        [(r["source"], r["words"], targets[r["source"]], math.ceil(r["n"] / GROUP_ROWS)) for r in sources],
        "source string, source_size long, target double, groups int")
    rated = (one_by_one(sized, "row_key", "rows", "copy").join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
             .withColumn("rate", F.when(F.col("size") > 0, F.expr("target / source_size")).otherwise(0.0)))

    def chance(draw: int) -> Column:
        return F.expr(f"pmod(xxhash64(row_key, copy, {draw}), 1073741824) / 1073741824D")

    result = ["row_key", "copy", "doc_id", "size", "source_size", "target"]
    open_ = rated.select(*result, "source", "rate", F.expr("pmod(xxhash64(row_key, copy, 1), groups)").alias("place"),
                         chance(2).alias("chance"))
    schema = StructType([*open_.schema.fields, StructField("done", BooleanType())])
    settled = []
    most = max((math.ceil(r["n"] / GROUP_ROWS) for r in sources), default=1)
    while True:
        level = stored(open_.groupBy("source", "place").applyInPandas(settle, schema), "mix-level")
        settled.append(level.where("done"))
        open_ = level.where("not done").drop("done").withColumns(
            {"place": F.expr(f"place div {FAN_IN}"), "chance": chance(2 + len(settled))})
        if most <= 1:
            break
        most = math.ceil(most / FAN_IN)
    taken = open_.select(*result, F.expr("floor(rate) + if(chance < rate - floor(rate), 1, 0)").cast("int").alias("copies"))
    for level in settled:
        taken = taken.unionByName(level.select(*result, F.col("rate").cast("int").alias("copies")))
    return taken


def row_key(documents: DataFrame) -> Column:
    """A hash of the whole row."""
    others = [documents[c] for c in documents.columns if c not in ("doc_id", "source", "text")]
    return F.xxhash64("doc_id", "source", "text", *([F.to_json(F.struct(*others))] if others else []))


def one_by_one(frame: DataFrame, key: str, times: str, number: str) -> DataFrame:
    """Each row as often as column ``times`` says, numbered from 1 in column ``number`` instead.

    Ranges of numbers are dealt to different tasks, so a row that is wanted very often fills none.
    """
    often = frame.where(F.col(times) > RANGE).withColumn(number, F.explode(F.expr(f"sequence(1L, `{times}`, {RANGE}L)")))
    dealt = often.repartition(key, number)
    dealt = dealt.withColumn(number, F.explode(F.expr(f"sequence(`{number}`, least(`{times}`, `{number}` + {RANGE - 1}L))")))
    once = frame.where(F.col(times).between(1, RANGE)).withColumn(number, F.explode(F.expr(f"sequence(1L, `{times}`)")))
    return once.unionByName(dealt).drop(times)


def mix_sources(documents: DataFrame, weights: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged."""
    taken = stored(copies_per_document(documents, weights).groupBy("row_key")
                   .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0"), "mix-copies")
    key, times, number = (free_name(documents, n) for n in ("row_key", "copies", "number"))
    keyed = documents.withColumn(key, row_key(documents))

    def matched(which: str) -> DataFrame:
        own = taken.where(which).select(F.col("row_key").alias(key), F.col("copies").alias(times))
        return keyed.join(own, key)

    # Equal rows are first made one, which is then taken as often as all of them together.
    repeated = matched("rows > 1").groupBy(key).agg(*[F.any_value(c).alias(c) for c in (*documents.columns, times)])
    every = matched("rows = 1").unionByName(repeated)
    return one_by_one(every, key, times, number).select(*documents.columns)
