"""Statistics of whole texts that quality rules and classifiers are built on."""

from __future__ import annotations

import numpy as np

from tessera.llm.texts import Texts, mix, owners, span_sums

WINDOW = 8

#: Names of the counts that text_counts returns, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_short_lines", "n_upper", "n_digits", "n_marks", "n_echoes", "n_distinct_words")
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


SYMBOLS = _table(b"#*$%&|<>")
UPPER = _table(bytes(range(65, 91)))
DIGITS = _table(b"0123456789")
MARKS = _table(b"!?\"'(),-./:;@[\\]^_`{}~+=")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of these are not a key's first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def repeated_window_words(words: np.ndarray, firsts: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """For each text the number of words inside word windows that it holds twice or more.

    ``words`` are word hashes, ``firsts`` the index of each text's first word.
    """
    covered = np.zeros(len(words), bool)
    if len(words) >= width:
        text = owners(firsts)
        last = len(words) - width + 1
        window = np.zeros(last, np.uint64)
        for i in range(width):
            window = window * np.uint64(0xD6E8FEB86659FD93) + words[i:i + last]
        places = np.flatnonzero(text[:last] == text[width - 1:])
        twice, _ = _repeated(mix(window[places] + text[places].astype(np.uint64)))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[places[twice]] += 1
        edges[places[twice] + width] -= 1
        covered = np.cumsum(edges[:-1]) > 0
    return span_sums(covered, firsts)


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The counts named in COUNTS, one array each.

    Words are maximal runs of bytes other than blanks, tabs, line feeds, vertical tabs,
    form feeds and carriage returns.  A duplicate line holds a word and equals an earlier
    line of its text; a short line has one to three words; an echo is a word equal to the
    word before it.  Characters are code points.
    """
    data = texts.data
    starts, ends, firsts = texts.words()
    words = texts.hashes(starts, ends)
    text = owners(firsts)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    line_starts, line_ends, line_firsts = texts.lines()
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    full = np.flatnonzero(line_words > 0)
    line_keys = texts.hashes(line_starts[full], line_ends[full])
    again = np.zeros(len(line_starts), bool)
    again[full] = _repeated(mix(line_keys + owners(line_firsts)[full].astype(np.uint64)))[1]

    echoes = np.zeros(len(words), bool)
    echoes[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    _, seen = _repeated(mix(words + text.astype(np.uint64)))
    return [
        np.diff(firsts),
        texts.sums(in_word & ((data & 0xC0) != 0x80)),
        texts.sums(SYMBOLS[data]),
        span_sums(again, line_firsts),
        repeated_window_words(words, firsts),
        span_sums(line_words > 0, line_firsts),
        span_sums((line_words > 0) & (line_words <= 3), line_firsts),
        texts.sums(UPPER[data]),
        texts.sums(DIGITS[data]),
        texts.sums(MARKS[data]),
        span_sums(echoes, firsts),
        np.diff(firsts) - span_sums(seen, firsts),
    ]
