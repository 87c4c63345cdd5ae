"""Toxicity scores from a logistic regression learned online.

The features of a text are hashes of its words, of pairs of neighbouring words and of
pairs with one word between them (skip-grams), lower-cased and without punctuation.
The model is trained with FTRL-proximal: every coordinate has its own learning rate,
and an L1 penalty keeps all weights at zero but those that repeatedly help.  What is
left is a few thousand numbers, which travel to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField

from ledgerlink.llm.text import LOWER, SpanHasher, mix, owner, text_slices, with_text_columns, word_spans

#: Words of features are runs of letters and digits; bytes above 127 belong to letters.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class ToxicityModel:
    """Weights of the features that count, sorted by feature, and the intercept."""
    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def _features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text of each."""
    folded = LOWER[data]
    starts, ends, firsts = word_spans(folded, offsets, _BREAK)
    word, text = SpanHasher(folded)(starts, ends), owner(firsts)
    found, of = [mix(word)], [text]
    for gap, seed in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = text[gap:] == text[:-gap]
        found.append(mix(word[:-gap] * np.uint64(seed) + word[gap:])[same])
        of.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int32), np.concatenate(of)


def _distinct(feature: np.ndarray, text: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text.astype(np.int64) << bits) | feature)
    return (both & ((1 << bits) - 1)).astype(np.int32), both >> bits


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_documents: int = 20_000, bits: int = 20,
                   passes: int = 6, alpha: float = 0.7, beta: float = 1.0, l1: float = 10.0,
                   l2: float = 1.0) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    At most about ``max_documents`` of them are used, drawn by a hash of their id; this
    bounds the one task that learns.  Labels that are null are left out; an id labelled
    twice counts as toxic if one of its labels says so.  Without any label, every
    document scores the same, below one half.
    """
    marked = (labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("_label")))
    share = max_documents / max(1, marked.count())
    order = F.xxhash64("_id")
    sample = marked.where(F.pmod(order, F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    # The sample holds about max_documents rows of two numbers, so it can be broadcast.
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_id").select("_text", "_label", order.alias("_order")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "_text"):
            feature, of = _distinct(*_features(data, offsets, bits), bits)
            cut = np.searchsorted(of, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column(1), part.column(2),
                 pa.array([feature[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())],
                ["label", "place", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(y, np.frombuffer(x, np.int32)) for b in batches
                for y, x in zip(b.column(0).to_pylist(), b.column(2).to_pylist())]
        z, n = np.zeros(1 << bits), np.zeros(1 << bits)
        positive = sum(y for y, _ in seen)
        bias = float(np.log((positive + 0.5) / (len(seen) - positive + 1.5)))

        def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
            return np.where(np.abs(zi) <= l1, 0.0,
                            (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

        for _ in range(passes):
            for y, x in seen:
                zi, ni = z[x], n[x]
                w = weights(zi, ni)
                g = 1.0 / (1.0 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - y
                z[x] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
                n[x] = ni + g * g
        w = weights(z, n)
        used = np.flatnonzero(w).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([used.tobytes()], pa.binary()), pa.array([w[used].tobytes()], pa.binary()),
             pa.array([bias])], ["features", "weights", "bias"])

    ordered = (rows.mapInArrow(extract, "label int, place long, features binary")
               .repartition(1).sortWithinPartitions("place", "features"))
    found = ordered.mapInArrow(learn, "features binary, weights binary, bias double").first()
    if found is None:  # Spark skips the task when it knows that there are no rows
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(0.5 / 1.5)), bits)
    return ToxicityModel(np.frombuffer(found["features"], np.int32),
                         np.frombuffer(found["weights"], np.float64), found["bias"], bits)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                  below: float | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half on) to every row.

    Texts that are null, empty or without words get the score of a text without known
    features.  With ``below``, rows that score at least that much are left out.
    """
    def start():
        table = np.zeros(1 << model.bits)
        table[model.features] = model.weights

        def score(data: np.ndarray, offsets: np.ndarray) -> list:
            feature, of = _features(data, offsets, model.bits)
            known = table[feature] != 0
            feature, of = _distinct(feature[known], of[known], model.bits)
            total = model.bias + np.bincount(of, table[feature], len(offsets) - 1)
            value = 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))
            out = [value, (value >= 0.5).astype(np.int32)]
            return out + [value < below] if below is not None else out
        return score

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    if below is None:
        return with_text_columns(docs, fields, start, text)
    kept = with_text_columns(docs, fields + [StructField("_below", BooleanType())], start, text, "_below")
    return kept.drop("_below")
