"""Find phrases whose words stand together far more often than their parts would suggest.

Every word occurrence opens one window: the word and those that follow it, up to the
longest phrase, padded where the sentence part ends.  Only these longest windows are
counted.  A ROLLUP over their columns then sums them for every shorter prefix, so the
occurrences of all phrases, of single words and of all words come from one table.

Most long windows occur a few times only.  A phrase cannot be frequent if two or three
neighbouring words in it rarely stand together, so a window ends early at such words.  Which
words, pairs and triples are frequent is known from a bitmap of fixed size: a rare one may
pass it by chance, which costs a row, but a frequent one always passes, so no count of
interest changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.text import LOWER, SpanHasher, mix, owner, text_slices, word_spans
from ledgerlink.session import checkpoint_root

#: Bytes that end a sentence part, and those that end a word.
PART_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
WORD_END = PART_END | np.isin(np.arange(256), list(b" \t"))

#: Runs of up to so many words have to be frequent for a window to go on.
GATED = 3
#: The score is an integer share of this number.
SCALE = 2_000_000


def _lead(values: np.ndarray, ahead: int) -> np.ndarray:
    """The value that comes ``ahead`` places later; zero or false beyond the end."""
    out = np.zeros_like(values)
    out[:max(0, len(values) - ahead)] = values[ahead:]
    return out


class _Words:
    """The words of many texts, and which of them follow each other in a sentence part."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        self.starts, self.ends, firsts = word_spans(data, offsets, WORD_END)
        self.of = owner(firsts)
        parts = np.zeros(len(data) + 1, np.int64)
        np.cumsum(PART_END[data], out=parts[1:])
        self.followed = np.zeros(len(self.starts), bool)
        self.followed[:-1] = ((parts[self.ends[:-1]] == parts[self.starts[1:]]) & (self.of[1:] == self.of[:-1]))
        self.groups = rows.column(0).dictionary_encode()

    def runs(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words from each word on: a hash of them with their group, and whether
        they stand in one sentence part."""
        names = self.groups.dictionary.to_pylist()
        seed = np.array([crc32(g.encode()) for g in names], np.uint64)[self.groups.indices.to_numpy()]
        word = mix(SpanHasher(self.data)(self.starts, self.ends) + seed[self.of])
        run, inside = word, np.ones(len(word), bool)
        yield run, inside
        for ahead in range(1, longest):
            run = mix(run * np.uint64(0x9FB21C651E98DF25) + _lead(word, ahead))
            inside = inside & _lead(self.followed, ahead - 1)
            yield run, inside

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Each word as a number, and the words that the numbers stand for."""
        letters = np.ascontiguousarray(self.data[~WORD_END[self.data]])
        offsets = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        words = pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary


def _places(hashed, bits: int):
    """The two places of a hash in a bitmap of ``2 ** bits`` bits; for arrays and columns."""
    low = (1 << bits) - 1
    if isinstance(hashed, Column):
        return [hashed.bitwiseAND(low), F.shiftrightunsigned(hashed, 64 - bits)]
    return [(hashed & np.uint64(low)).astype(np.int64), (hashed >> np.uint64(64 - bits)).astype(np.int64)]


def _marked(bitmap: np.ndarray, hashed: np.ndarray, bits: int) -> np.ndarray:
    one, two = ((bitmap[p >> 5] >> (p & 31).astype(np.uint32)) & 1 == 1 for p in _places(hashed, bits))
    return one & two


def _frequent(texts: DataFrame, min_count: int, longest: int, bits: int) -> np.ndarray:
    """A bitmap in which each run of up to ``longest`` words is marked that occurs
    ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            runs = [run[inside] for run, inside in _Words(rows, data, offsets).runs(longest)]
            found, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    place = F.explode(F.array(*_places(F.col("hash"), bits)))
    cells = (texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).select(place.alias("place"))
             .groupBy(F.shiftright("place", 5).cast("int").alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 31))")).alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return table


def _windows(texts: DataFrame, frequent: np.ndarray, longest: int, bits: int) -> DataFrame:
    """``group, w1, w2, ..., n``: how often each longest window occurs in a slice of the text.
    A rare word opens an empty window, which counts for its group only."""
    names = [f"w{i + 1}" for i in range(longest)]
    shared = texts.sparkSession.sparkContext.broadcast(frequent)  # 2 ** bits bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for rows, data, offsets in text_slices(batches, "text"):
            words = _Words(rows, data, offsets)
            if not len(words.starts):
                continue
            code, spelled = words.codes()
            columns = [words.groups.indices.to_numpy()[words.of]]
            known = words.runs(min(longest, GATED))
            for ahead in range(longest):
                if ahead < GATED:
                    run, inside = next(known)
                    fits = inside & _marked(bitmap, run, bits)
                if ahead:
                    fits = fits & before & _lead(before, 1)
                columns.append(np.where(fits, _lead(code, ahead), -1))
                before = fits
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            new = np.ones(len(order), bool)
            new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
            first = np.flatnonzero(new)
            texts_of = [words.groups.dictionary.take(pa.array(columns[0][first]))]
            texts_of += [spelled.take(pa.array(c[first], mask=c[first] < 0)) for c in columns[1:]]
            yield pa.RecordBatch.from_arrays([*texts_of, pa.array(np.diff(np.append(first, len(order))))],
                                             ["group", *names, "n"])

    return texts.mapInArrow(count, "group string, " + ", ".join(f"{w} string" for w in names) + ", n long")


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang", min_count: int = 30,
                  longest: int = 4, bits: int = 26) -> DataFrame:
    """``group, words, phrase, n``: every phrase of up to ``longest`` words that occurs at least
    ``min_count`` times in its group, and with ``words`` 0 how many words the group has."""
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    windows = _windows(texts, _frequent(texts, min_count, min(longest, GATED), bits), longest, bits)
    names = windows.columns[1:-1]
    # The grouping id has one bit for each column that a level sums over, the last column lowest.
    level = F.grouping_id()
    summed = windows.rollup("group", *names).agg(F.sum("n").alias("n"), level.alias("level"))
    whole = F.col("level") == (1 << longest) - 1
    unpadded, words = whole, F.lit(0)
    for i, name in enumerate(names):
        here = F.col("level") == (1 << (longest - 1 - i)) - 1
        unpadded = unpadded | (here & F.col(name).isNotNull())
        words = F.when(here, i + 1).otherwise(words)
    # Stated apart from the count, the condition on columns is applied before rows are summed.
    return (summed.where(unpadded & (F.col("n") >= F.when(whole, 1).otherwise(min_count)))
            .select("group", words.alias("words"), F.concat_ws(" ", *names).alias("phrase"), "n"))


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", min_count: int = 30,
                 longest: int = 4, within_percent: int = 80, best: int = 2000, bits: int = 26) -> DataFrame:
    """The ``best`` phrases of each group: ``group, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words
    of the group.  The score is ``floor(2000000 * a / (l + r))`` for the cut where this is
    lowest: one million for words that never occur apart.  A phrase is left out if a longer one
    around it occurs at least ``within_percent`` % as often.  Case is ignored for A-Z.  Texts
    that are null count as empty; rows without a group form the group ``und``.  ``bits`` sets
    the size of the bitmap of frequent words and has no influence on results.
    """
    checkpoint_root(docs.sparkSession)
    counted = count_phrases(docs, text, group, min_count, longest, bits).checkpoint()

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")

    found = counted.where("words > 1").select("group", "phrase", "words", F.col("n").alias("a"))
    exact = "decimal(38,0)"

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size))))
    around = (found.where("words > 2").select(F.col("group").alias("_group"), F.explode(inner).alias("_phrase"), "a")
              .groupBy("_group", "_phrase").agg(F.max("a").alias("_around")))
    same = (F.col("group") == F.col("_group")) & (F.col("phrase") == F.col("_phrase"))
    covered = F.col("_around").cast("decimal(25,0)") * 100 >= F.col("a").cast("decimal(25,0)") * within_percent
    free = found.join(around, same, "left").where(~F.coalesce(covered, F.lit(False))).drop("_group", "_phrase", "_around")

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "group", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("_left"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        sizes = counted.select(F.col("group").alias("_group"), F.col("phrase").alias("_part"), F.col("n").alias(name))
        cuts = (cuts.join(sizes, (F.col("group") == F.col("_group")) & (F.col(side) == F.col("_part")))
                .drop("_group", "_part", side))
    score = F.expr(f"(cast(a as {exact}) * {SCALE}) div (cast(l as {exact}) + r)")
    scored = (cuts.withColumn("score", score).groupBy("group", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))
              .select("group", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    # The best of each share of a group first, so that no task ranks a whole group.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(1024))
    some = (scored.withColumn("_share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("group", "_share").orderBy(*order)))
            .where(F.col("rank") <= best))
    top = (some.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)))
           .where(F.col("rank") <= best))
    totals = counted.where("words = 0").select(F.col("group").alias("_group"), F.col("n"))
    return (top.join(totals, F.col("group") == F.col("_group"))
            .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
