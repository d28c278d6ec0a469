"""Operators on single texts against plain versions.  All texts are made up for these tests."""

import functools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import licenses, pieces, ppm, simhash
from tessera.llm.additive import fit_additive, score_quality
from tessera.llm.outliers import judge_quality
from tessera.llm.statistics import COUNTS, text_counts
from tessera.llm.texts import blocks

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "one", "É ß x", "a b c a b c " * 9, "same line\nsame line\n\nother", "x" * 5000,
       "漢字 かな\r\nA#B $%& <i>|</i>", "The the THE\x0bend"]


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru"], 3)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, t, "en", None if i % 3 else "s", i) for i, t in enumerate([*ODD, *(prose(i, 40 + i) for i in range(30))])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score_of_old long")


def test_counts_match_plain_python():
    texts = [*ODD, prose(1, 50) + " " + prose(1, 50)]
    found = [text_counts(b) for b in blocks(pa.array(texts), limit=64)]
    counts = {name: np.concatenate([f[i] for f in found]).tolist() for i, name in enumerate(COUNTS)}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        inside = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        expected = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_lines": len(lines),
                    "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
                    "n_repeat_words": len(inside), "n_distinct_words": len(set(words))}
        assert {k: counts[k][i] for k in expected} == expected, text


def test_fingerprints_follow_their_definition():
    for text, got in zip(ODD, np.concatenate([simhash.fingerprints(b) for b in blocks(pa.array(ODD))]), strict=True):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert int(got) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("long_list", [2, 8192])
def test_lists_link_all_near_fingerprints(long_list):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 6))]))
    forest = simhash.Forest(len(prints))
    for number, positions in enumerate(simhash.POSITION_SETS):
        keys = sum(((prints >> np.uint64(8 * p)) & np.uint64(255)) << np.uint64(8 * i) for i, p in enumerate(positions))
        keys = keys.astype(np.int64) + (number << 32)
        order = np.lexsort((prints, keys))
        a, b = simhash.list_links(keys[order], prints[order], long_list)
        forest.unite(np.searchsorted(prints, a), np.searchsorted(prints, b))
    direct = simhash.Forest(len(prints))
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    direct.unite(i, j)
    every = np.arange(len(prints))
    assert (forest.roots(every) == direct.roots(every)).all()


def test_likelihood_baseline_and_normalised_trie(spark, frame):
    held = "doc_id % 4 = 1"
    rows = ppm.score_texts(frame, held, frequent_share=0.01).collect()
    tokens = {r.doc_id: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), "\n"] for r in frame.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 4 != 1 for w in t)
    total = sum(counts.values())
    assert len(rows) == frame.count() and {"lang", "score_of_old"} <= set(rows[0].asDict())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    empty = ppm.score_texts(frame.limit(0)).collect()
    assert empty == []


def test_likelihood_uses_every_context(spark, frame):
    held, order = "doc_id % 4 = 1", 3
    texts = {r.doc_id: b"\xff" * order + (r.text or "").encode().lower() + b"\xff" for r in frame.collect()}
    after: dict[bytes, Counter] = {}
    for i, t in texts.items():
        for at in range(order, len(t)) if i % 4 != 1 else ():
            for length in range(order + 1):
                after.setdefault(t[at - length:at], Counter())[t[at]] += 1

    @functools.cache
    def share(context: bytes | None, symbol: int) -> float:
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        seen = after.get(context)
        if not seen:
            return share(shorter, symbol)
        if symbol in seen:
            return (seen[symbol] - 0.5) / seen.total()
        return share(shorter, symbol) * 0.5 * len(seen) / seen.total() / (1 - sum(share(shorter, s) for s in seen))

    expected = {i: sum(math.log10(share(t[at - order:at], t[at])) for at in range(order, len(t))) for i, t in texts.items()}
    for shares in ({}, {"smallest_share": 0.01, "frequent_share": 0.001}, {"smallest_share": 2, "frequent_share": 2}):
        found = {r.doc_id: r.score for r in ppm.score_texts(frame, held, order, **shares).collect()}
        assert found == pytest.approx(expected, rel=1e-5)


def test_trie_gives_distributions():
    block = next(blocks(pa.array([prose(2, 200), "", "abc"])))
    trie_rows = []
    framed, places, _ = ppm.framed_bytes(block, 2)
    for length in range(3):
        seen = Counter((int("".join(f"{framed[p - b]:02x}" for b in range(length, 0, -1)) or "0", 16), int(framed[p])) for p in places)
        trie_rows += [(length, c, s, n) for (c, s), n in seen.items()]
    import pandas as pd
    trie = ppm.build_trie(pd.DataFrame(trie_rows, columns=["length", "context", "symbol", "n"]), 2)
    assert np.allclose((10.0 ** trie.log10[:, trie.column].astype(float)).sum(1), 1, atol=1e-4)
    assert trie.score(block)[1] < 0


def test_pieces_are_the_best_and_restore_the_text(spark, frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(spark, path)
    value = {i: v for v, i in vocabulary.scores.values()}
    for text in (prose(4, 60).replace(" ", ""), "▁the▁cat" * 40, "aaaa" * 50):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[a] + vocabulary.scores[text[a:end]][0] for a in range(max(0, end - vocabulary.longest), end)
                            if text[a:end] in vocabulary.scores))
        assert sum(value[i] for i in pieces.best_pieces(text, vocabulary)) == pytest.approx(best[-1])
    encoded = pieces.encode_texts(frame, path)
    assert all(r.restored and len(r.ids) == r.n_pieces for r in encoded.collect())
    decoded = pieces.decode_ids(encoded.select("doc_id", "ids"), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {r.doc_id: r.text or "" for r in frame.collect()}


def test_quality_scores_separate_held_out_texts(spark):
    texts = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "$$ ### ")) for i in range(200)]
    documents = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None), (3, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(documents, labels, "doc_id % 5 = 0").collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(0, 200, 5))
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}


def test_good_texts_are_kept_where_they_are(spark, tmp_path, capsys):
    texts = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "$$ ### ")) for i in range(200)]
    documents = spark.createDataFrame([*texts, texts[1], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scored = score_quality(documents, labels)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        good = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
        good.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in capsys.readouterr().out
    kept = sorted(r.doc_id for r in good.collect())
    assert kept == sorted(r.doc_id for r in scored.where("score >= 0.3").collect()) and kept.count(1) == 2


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_rules_reject_outliers_and_keep_plain_texts(spark, frame):
    junk = spark.createDataFrame([(500, prose(9, 60).replace(" ", "## "), "en", "s", 0), (501, prose(9, 60).upper(), "en", "s", 0)], frame.schema)
    rows = {r.doc_id: r for r in judge_quality(frame.union(junk)).collect()}
    assert all(rows[i].kept for i in range(len(ODD), len(ODD) + 30))
    assert not rows[500].kept and not rows[501].kept and not rows[500].base_failed
    assert all(rows[i].base_failed and not rows[i].kept for i in range(5))
    assert judge_quality(frame.limit(0)).collect() == []


def test_license_spans(spark):
    notice = licenses.NOTICES["MIT-header"]
    edited = notice.replace("free of charge, ", "").replace("obtaining", "who obtains")
    texts = [f"É first. {notice} rest", f"{prose(1, 30)}\n// {edited}", "Released  under\nthe mit license.", prose(2, 50), None, ""]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT-header"), (1, "MIT-header"), (2, "MIT")]
    assert texts[0].encode()[found[0].start:found[0].stop].decode() == notice
    assert found[0].coverage == 1 > found[1].coverage >= 0.8


def test_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 9.0": None,
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Released under the Acme License": None, "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0-tag",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0-header",
        "This is free and unencumbered software released into the public domain.": "Unlicense-header"}
    found = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {t: name for t, name in texts.items() if name}
