"""License scan: winnowed fingerprints find candidate notices, banded alignment measures them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.llm.tables import carries_other_columns
from tessera.llm.texts import WHITE, Texts, blocks, mix, owners

#: Licenses by their SPDX identifiers, with the names that notices use.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    "EPL-1.0": "Eclipse Public License 1.0",
    "EPL-2.0": "Eclipse Public License 2.0",
    "EUPL-1.2": "European Union Public Licence 1.2",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Unlicense": "Unlicense",
    "Zlib": "zlib License",
}
CC_PARTS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_header(name: str, version: str) -> str:
    return ("you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version")


def _notices() -> dict[str, str]:
    found = {key: f"Licensed under the {name}" for key, name in NAMES.items()}
    found |= {f"{key}-tag": f"SPDX-License-Identifier: {key}" for key in NAMES}
    for kind in CC_KINDS:
        long = "-".join(["Attribution", *(CC_PARTS[part] for part in kind.split("-")[1:])])
        for version, area in CC_VERSIONS.items():
            key = f"CC-{kind}-{version}"
            found |= {key: f"Licensed under CC {kind} {version}", f"{key}-tag": f"SPDX-License-Identifier: {key}",
                      f"{key}-header": f"This work is licensed under a Creative Commons {long} {version} {area} License"}
    return found


#: Notices that projects put into their files, as their licenses or publishers word them, and the
#: headings and opening or telling sentences of license texts.
NOTICES = _notices() | {
    "AGPL-3.0-header": _gnu_header("GNU Affero General Public License", "3"),
    "AGPL-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "Apache-2.0-title": "Apache License Version 2.0, January 2004",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "BSD-2-Clause-text": (
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    "BSD-3-Clause-text": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"),
    "GPL-2.0-header": _gnu_header("GNU General Public License", "2"),
    "GPL-2.0-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-header": "This program is free software: " + _gnu_header("GNU General Public License", "3"),
    "GPL-3.0-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "ISC-header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "LGPL-2.1-header": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-header": _gnu_header("GNU Lesser General Public License", "3"),
    "LGPL-3.0-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MIT-header": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense-header": "This is free and unencumbered software released into the public domain",
}
#: Words that tell licenses apart; a place is named after a notice only if both hold the same ones in order.
TELLING = ({part.lower() for key in NAMES for part in re.split("[-.]", key)} - {"clause"}
           | {w.lower() for pair in CC_PARTS.items() for w in pair} | set("0123456789")
           | {"affero", "boost", "documentation", "eclipse", "european", "lesser", "library", "mozilla", "noderivs"})

GRAM, WINDOW, BAND = 2, 2, 4

PLAIN = WHITE.copy()
PLAIN[list(b"\"'(),-.:;*#/<>")] = True


def normal_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-case words without punctuation, their starts and ends, and each text's first."""
    lowered = texts.lower()
    starts, ends, firsts = lowered.pieces(~PLAIN[lowered.data])
    return lowered.hashes(starts, ends), starts, ends, firsts


def winnow(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the smallest of each WINDOW neighbouring hashes of GRAM words."""
    last = len(words) - GRAM + 1
    if last <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    text = owners(firsts)
    grams = np.zeros(last, np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9FB21C651E98DF25) + words[i:i + last]
    places = np.flatnonzero(text[:last] == text[GRAM - 1:])
    grams = mix(grams[places])
    chosen = np.zeros(len(places), bool)
    alone = np.bincount(text[places], minlength=len(firsts))[text[places]] < WINDOW
    chosen |= alone
    for i in range(len(places) and 1, len(places) and WINDOW):
        pairs = text[places[:-i]] == text[places[i:]]
        smaller = grams[:-i] < grams[i:]
        chosen[:-i] |= pairs & smaller
        chosen[i:] |= pairs & ~smaller
    return places[chosen], grams[chosen]


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words matched in order near the diagonal ``shift``, and the first and last word matched.

    Word j of the template may meet word ``j + shift + d`` with d from -BAND to BAND.
    """
    width = 2 * BAND + 1
    row: list[tuple[int, int, int]] = [(0, -1, -1)] * (width + 1)
    for j, word in enumerate(template.tolist()):
        new: list[tuple[int, int, int]] = []
        for d in range(width):
            at = j + shift + d - BAND
            best = row[d + 1] if d + 1 < width else (0, -1, -1)
            if d and new[d - 1][0] > best[0]:
                best = new[d - 1]
            matched, first, _ = row[d]
            if 0 <= at < len(words) and words[at] == word and matched + 1 > best[0]:
                best = (matched + 1, at if first < 0 else first, at)
            new.append(best)
        row = [*new, (0, -1, -1)]
    return max(row, key=lambda r: r[0])


@carries_other_columns("text")
def scan_licenses(documents: DataFrame, notices: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """One row per notice found: ``license``, ``coverage``, ``start`` and ``stop``; ``text`` is dropped.

    documents: ``text`` and any other columns, which stay.  notices: license name to notice text.
    coverage is the share of the notice's words matched in order; ``start`` and ``stop`` are byte
    offsets in the UTF-8 text.  Versions and other words that tell licenses apart must agree.  Where findings overlap, the one with most matched words stays
    (then higher coverage, then the first name).  Null and empty texts have none.
    """
    spark = documents.sparkSession
    names = sorted(notices or NOTICES)
    templates = [normal_words(t)[0] for t in (next(blocks(pa.array([(notices or NOTICES)[n]]))) for n in names)]
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for number, words in enumerate(templates):
        places, grams = winnow(words, np.array([0, len(words)]))
        for place, gram in zip(places.tolist(), grams.tolist(), strict=True):
            index[gram].append((number, place))
    telling = normal_words(next(blocks(pa.array([" ".join(sorted(TELLING))]))))[0]
    marks = [t[np.isin(t, telling)] for t in templates]
    shared = spark.sparkContext.broadcast((templates, dict(index), np.array(sorted(index), np.uint64), telling, marks))
    rest = [f for f in documents.schema.fields if f.name != "text"]
    schema = StructType([*rest, *StructType.fromDDL("license string, coverage double, start int, stop int").fields])
    columns = schema.names

    def find(block: Texts) -> Iterator[tuple[int, str, float, int, int]]:
        templates, index, keys, telling, marks = shared.value
        words, starts, ends, firsts = normal_words(block)
        places, grams = winnow(words, firsts)
        hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, grams), len(keys) - 1)] == grams)
        text = owners(firsts)
        tried: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for hit in hits.tolist():
            for number, place in index[int(grams[hit])]:
                tried[int(text[places[hit]])].add((number, int(places[hit]) - place))
        for i, candidates in tried.items():
            found = []
            low, high = int(firsts[i]), int(firsts[i + 1])
            for number, shift in candidates:
                near = words[max(low, shift - BAND):min(high, shift + len(templates[number]) + BAND)]
                if not np.isin(marks[number], near).all():
                    continue
                matched, first, last = align(templates[number], words[low:high], shift - low)
                coverage = matched / len(templates[number])
                if coverage < min_coverage:
                    continue
                place = words[low + first:low + last + 1]
                if np.array_equal(place[np.isin(place, telling)], marks[number]):
                    found.append((-matched, -coverage, names[number], low + first, low + last))
            taken: list[tuple[int, int]] = []
            for _, coverage, name, first, last in sorted(found):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    yield i, name, -coverage, int(starts[first] - block.offsets[i]), int(ends[last] - block.offsets[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            for block in blocks(batch.column(at)):
                found = list(find(block))
                rows = pa.array([f[0] + block.first for f in found], pa.int64())
                kinds = (pa.string(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *(c.take(rows) for i, c in enumerate(batch.columns) if i != at),
                    *(pa.array([f[k + 1] for f in found], kind) for k, kind in enumerate(kinds))], columns)

    return documents.mapInArrow(run, schema)
