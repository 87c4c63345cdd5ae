"""Vectorised work on the UTF-8 bytes of a text column.

Operators that read every character of a corpus do so in Arrow batches: the bytes
of many documents lie one after another in a single array, and words, lines and
hashes are found for all of them at once.  A batch is cut into slices of bounded
size first, so memory does not depend on how long documents are (a document longer
than a slice is handled alone).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

#: True for the ASCII white space bytes: space, tab, line feed, \v, \f, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a string column, and where each value starts
    (one entry more than values).  A null has no bytes."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about ``slice_bytes`` of text;
    yields the rows with their bytes and offsets."""
    for batch in batches:
        _, offsets = column_bytes(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
            rows = batch.slice(first, min(max(last - first, 1), SLICE_ROWS))
            yield rows, *column_bytes(rows.column(rows.schema.get_field_index(text)))
            first += rows.num_rows


def with_text_columns(docs: DataFrame, fields: list[StructField],
                      start: Callable[[], Callable[[np.ndarray, np.ndarray], list]],
                      text: str = "text", keep: str | None = None) -> DataFrame:
    """Append columns computed from the bytes of a text column.

    ``start`` runs once in each task and returns a function of the bytes and offsets
    of many texts, which returns one array per field of ``fields``.  All columns of
    ``docs`` stay; one that has the name of a new column is replaced, as
    ``DataFrame.withColumn`` does.  With ``keep``, only rows for which the new boolean
    column of that name is true are returned.
    """
    new = [f.name for f in fields]
    kept = [f for f in docs.schema.fields if f.name not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for rows, data, offsets in text_slices(batches, text):
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(data, offsets)]
            out = pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index(f.name)) for f in kept] + columns,
                [f.name for f in kept] + new)
            yield out.filter(columns[new.index(keep)]) if keep else out

    return docs.mapInArrow(run, StructType(kept + fields))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               space: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of bytes that ``space`` does not mark), and
    for each text the index of its first word (one entry more than texts)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of one byte array, each in constant time: a
    polynomial hash of every prefix is stored, and a span's hash is the difference of
    two, moved to a common origin."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._prefix[1:])
        powers[1:] = _INVERSE
        self._back = np.multiply.accumulate(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._back[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every position on; only high bits are good."""
        return (self._prefix[width:] - self._prefix[:-width]) * self._back[:len(self._back) - width]


def owner(firsts: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from the first word of each text."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum values of words (or bytes) for each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[firsts])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = later[order[1:][same]] = True
    return again, later
