"""Clusters, languages and phrases against plain versions.  All rows are made up for these tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import phrases
from tessera.llm.language_id import identify_languages
from tessera.llm.phrases import best_phrases
from tessera.llm.sharded_lloyd import cluster_vectors
from tessera.llm.tables import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_clusters(points, clusters, rounds):
    """Lloyd's algorithm on integers, one vector at a time."""
    kept = [(k, [int(np.floor(x * 1024)) for x in v]) for k, v in points]
    kept.sort(key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [list(v) for _, v in kept[:clusters]]
    far = lambda v, c: sum((a - b)**2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        labels = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            if own := [v for (_, v), label in zip(kept, labels, strict=True) if label == c]:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((k, nearest(v)[1], nearest(v)[0], hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest())
                  for k, v in kept)


@pytest.mark.parametrize(("n", "width"), [(300, 2), (300, 5), (3, 4), (0, 4)])
def test_clusters_match_plain_version(spark, n, width):
    rng = np.random.default_rng(n)
    points = [(i, rng.standard_normal(5).tolist()) for i in range(n)]
    points = points + points[:40] + [(900, [0.5] * 5)] * 30 * bool(n)
    odd = [(1, None), (2, []), (3, [1.0] * 4), (4, [1.0, None, 1.0, 1.0, 1.0]), (5, [float("inf")] * 5), (6, [float("nan")] * 5)]
    rows = spark.createDataFrame([(*p, "x") for p in points + odd], "vec_id long, embedding array<double>, cluster string").repartition(4)
    found = cluster_vectors(rows, dimensions=5, clusters=4, rounds=4, width=width, block_rows=50).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == plain_clusters(points, 4, 4)
    assert {r.inertia for r in found} == ({sum(r.distance for r in found)} if n else set())
    assert all(r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster) for r in found)


def plain_phrases(documents, top, threshold):
    counts: dict[str, Counter] = {}
    for text, lang in documents:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        held = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= 80 * f[p[i:i + n]]}
        rows = []
        for p in frequent.keys() - held:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("top", "shards"), [(2000, 2), (7, 5)])
def test_phrases_match_plain_counts(spark, top, shards):
    rng = np.random.default_rng(8)
    vocabulary = np.array(["The", "of", "new", "york", "é", "É", "漢字", "a$b", "x1", " ", "end.", "so,", "one\ttwo", "\n"] + [f"w{i}" for i in range(30)])
    share = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, 60, p=share / share.sum())) for _ in range(160)]
    # Few of one kind in most shards, so that phrases reach the threshold late.
    documents = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)] + [
        (None, "en"), ("", "xx"), (" . ", None), ("same words here " * 50, "en"), ("late phrase to find. " * 12, "de"), ("late phrase to find. " * 12, "de")]
    rows = spark.createDataFrame([(*d, 0) for d in documents], "text string, lang string, score int").repartition(3)
    found = best_phrases(rows, top=top, threshold=12, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(documents, top, 12)


def test_phrases_are_counted_in_full_where_the_table_is_crowded(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLOTS", 1 << 15)
    # Every phrase stands in three texts, so most are frequent only after all texts were scanned.
    sayings = [" ".join(f"w{i}x{k}" for k in range(4)) for i in range(2000)]
    documents = [(". ".join(sayings[i] for i in np.random.default_rng(seed).permutation(2000)[part::50]), "en")
                 for seed in range(3) for part in range(50)]
    found = best_phrases(spark.createDataFrame(documents, "text string, lang string"), top=20000, threshold=3)
    assert sorted(map(tuple, found.collect())) == plain_phrases(documents, 20000, 3)


def test_no_phrases_without_texts(spark):
    assert best_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ster", "und", "ach"], "cc": ["ção", "é", "ou"]}
    say = lambda lang: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(rng.integers(3, 40)))
    rows = [(i, say(lang), lang, 1) for i, lang in enumerate(list(parts) * 60)]
    odd = [(500, None, "aa", 1), (501, "", "aa", 1), (502, "12 %% 34", "bb", 1), (503, say("bb") * 4000, None, 1), (504, "漢字漢字漢字", None, 1),
           (None, say("aa"), None, 1), (505, say("cc"), None, 1), (505, say("cc"), None, 1)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred int")
    found = identify_languages(documents, "doc_id % 4 = 2").collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([by_id[i].lang_pred == lang for i, _, lang, _ in rows if i % 4 == 2]) >= 0.95
    assert all(by_id[i][1:] == ("und", 0.0, True) for i in (500, 501, 502))
    assert by_id[503].lang_pred == "bb" and by_id[None].lang_pred == "aa" and by_id[505].lang_pred == "cc"
    assert by_id[504].rejected and by_id[504].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_without_anything_to_learn(spark):
    documents = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {tuple(r) for r in identify_languages(documents).collect()} == {(1, "und", 0.0, True), (2, "und", 0.0, True)}
    assert identify_languages(documents.limit(0)).collect() == []


def test_rare_phrases_are_not_carried_to_the_next_scan(spark, monkeypatch):
    shard = F.expr("pmod(xxhash64(text), 2)").alias("shard")
    dealt = spark.range(200).select(F.format_string("north wind w%d", "id").alias("text")).select("text", shard).orderBy("text").collect()
    texts = [[r.text for r in dealt if r.shard == part] for part in (0, 1)]
    # Thirty times in all, once in the first scan: just frequent, though its first count is dropped.
    rows = [(t, "en") for t in [*texts[0][:1], *texts[1][:29]]]
    rows += [(f"rare{i}", "en") for i in range(400)]
    sizes = []
    monkeypatch.setattr(phrases, "stored", lambda frame, job: sizes.append((job, frame.count())) or stored(frame, job))
    found = best_phrases(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert [(r.phrase, r.a, r.l, r.r) for r in found] == [("north wind", 30, 30, 30)]
    scans = [n for job, n in sizes if job == "phrase-counts"]
    assert scans[1] < 300  # the other half of the rare words
