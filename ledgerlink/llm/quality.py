"""Rules that tell prose from junk, tried in the order that rejects most for least work.

The figures of the base rule are computed for every text.  The other rules form a
cascade: each reads only the texts that no rule before it has rejected.  Which comes
first is decided on a small sample, by the share of texts that a rule rejects for each
second that it takes.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from ledgerlink.llm.text import (SpanHasher, column_bytes, mix, owner, per_text, repeated, with_text_columns,
                                 word_spans)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_LINE_END = np.arange(256) == 10


def text_figures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """For each text: its words, their characters, symbols, repeated lines and words in
    repeated three-word windows."""
    starts, ends, firsts = word_spans(data, offsets)
    hashes, text = SpanHasher(data), owner(firsts)
    tag = mix(np.arange(len(offsets), dtype=np.uint64))
    word = hashes(starts, ends)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])

    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        inside = text[2:] == text[:-2]
        window = mix(mix(word[:-2] + tag[text[:-2]]) + word[1:-1]) * np.uint64(3) + word[2:]
        again, _ = repeated(window[inside])
        first = np.flatnonzero(inside)[again]
        for i in range(3):
            covered[first + i] = True

    breaks = np.flatnonzero(_LINE_END[data])
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_starts = np.concatenate([[0], line_ends[:-1]])
    line_starts = line_starts + (np.isin(line_starts, breaks) & (line_starts < line_ends))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    a, b = line_starts[full], line_ends[full]
    of = np.searchsorted(offsets, a, side="right") - 1
    _, later = repeated(mix(hashes(a, b) + tag[of]))
    return {"n_words": np.diff(firsts), "word_chars": per_text(letters[ends] - letters[starts], firsts),
            "n_symbols": per_text(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(of[later], minlength=len(offsets) - 1),
            "n_repeat_words": per_text(covered, firsts),
            "n_lines": np.bincount(of, minlength=len(offsets) - 1)}


#: A rule gets the bytes and offsets of texts and their numbers of words, and says which it rejects.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def many_symbols(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """More than one symbol in ten words: markup, tables or noise."""
    return 10 * per_text(_SYMBOL[data], offsets) > words


def mostly_capitals(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """More than half as many ASCII capitals as small letters."""
    return 2 * per_text(_UPPER[data], offsets) > per_text(_LOWER[data], offsets)


def many_exclamations(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """More than one exclamation mark in ten words."""
    return 10 * per_text(data == 33, offsets) > words


def repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """More than half of the lines repeat an earlier line."""
    figures = text_figures(data, offsets)
    return 2 * figures["n_dup_lines"] > figures["n_lines"]


RULES: dict[str, Rule] = {"repeated_lines": repeated_lines, "many_symbols": many_symbols,
                          "mostly_capitals": mostly_capitals, "many_exclamations": many_exclamations}


def rank_rules(docs: DataFrame, rules: dict[str, Rule], text: str = "text", sample: int = 500) -> list[str]:
    """Names of the rules in the order in which to try them: by texts rejected for each
    second of work on the first ``sample`` texts of the table.  Only the order of work
    depends on them."""
    data, offsets = column_bytes(pa.array([r[0] for r in docs.select(text).take(sample)], pa.string()))
    words = np.diff(word_spans(data, offsets)[2])
    rate = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = int(rule(data, offsets, words).sum())
        rate[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -rate[name])


def with_quality(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES,
                 order: list[str] | None = None) -> DataFrame:
    """Add the figures of every text, ``base_failed`` (under 50 words, or more than half of
    them in repeated three-word windows) and ``kept`` (no rule rejects the text).

    A text that is null, empty or only white space has no words and is not kept.
    """
    order = order or rank_rules(docs, rules, text)
    ranked = [rules[name] for name in order]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def start():
        def judge(data: np.ndarray, offsets: np.ndarray) -> list:
            figures = text_figures(data, offsets)
            words = figures["n_words"]
            failed = (words < 50) | (100 * figures["n_repeat_words"] > 50 * words)
            left = np.flatnonzero(~failed)
            for rule in ranked:
                if not len(left):
                    break
                chosen = np.zeros(len(words), bool)
                chosen[left] = True
                size = np.diff(offsets)
                part = data[np.repeat(chosen, size)]
                left = left[~rule(part, np.concatenate([[0], np.cumsum(size[left])]), words[left])]
            kept = np.zeros(len(words), bool)
            kept[left] = True
            return [figures[n].astype(np.int64) for n in names] + [failed, kept]
        return judge

    fields = [StructField(n, LongType()) for n in names]
    return with_text_columns(docs, fields + [StructField("base_failed", BooleanType()),
                                             StructField("kept", BooleanType())], start, text)
