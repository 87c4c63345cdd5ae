"""Remove passages that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes is repeated if it also starts anywhere else; every byte that a
repeated string covers is removed.  Each such string has an anchor: the place inside it
where a hash of the next bytes is least.  Equal strings have the same anchor, so only texts
around equal anchors need to be compared, about one place in seventy bytes.  Neighbouring
strings with one anchor form a stretch of text.  Where a whole stretch occurs again, so do
all its strings.  Other stretches whose anchors occur again, such as those at the edges of
a copied passage, are gathered by anchor and their strings compared one by one.  Where an
anchor has very many places, no task gets all the texts around it: stretches are cut into
blocks of a few strings, which are compared by their hashes as stretches are.  Only blocks
that are alike in part are taken apart into strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerlink.llm.text import SpanHasher, column_bytes, owner, repeated, text_slices
from ledgerlink.llm.tiles import whole_groups
from ledgerlink.session import checkpoint_root

#: Bytes hashed at an anchor.
ANCHOR_BYTES = 64
#: The most places of one anchor whose texts are gathered in one task.
GATHERED_PLACES = 1000
#: Neighbouring strings in a block.
BLOCK_STRINGS = 16
#: Texts are read in slices of so many bytes: tables over all their places take about a hundred times as much.
SLICE_BYTES = 1 << 18
#: Stretches compared at a time.
COMPARED_STRETCHES = 4000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text, first and last start and anchor
    (counted in all bytes), and hashes of the anchor's bytes and of the whole run."""
    names = ("text", "first", "last", "anchor", "gram", "whole")
    if len(data) < length:
        return {n: np.zeros(0, np.int64) for n in names}
    hashes = SpanHasher(data)
    place = np.arange(len(data) - ANCHOR_BYTES + 1)
    # The place in the low bits makes the first of equal hashes the least.
    least = (hashes(place, place + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    count = np.maximum(0, np.diff(offsets) - length + 1)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(count) + count, count)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.ones(len(start) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    a, b = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
    first, last, anchor = start[a], start[b], anchor[a]
    return dict(zip(names, (text[a], first, last, anchor, hashes(anchor, anchor + ANCHOR_BYTES).view(np.int64),
                            hashes(first, last + length).view(np.int64))))


def blocks(data: np.ndarray, first: np.ndarray, last: np.ndarray, gram: np.ndarray,
           length: int) -> dict[str, np.ndarray]:
    """Cut stretches into blocks of strings whose starts lie equally far from the anchor, so that
    equal strings are in blocks of one kind: the stretch, first and last start, and hashes of the
    bytes that all strings of such a block share and of the whole block."""
    hashes = SpanHasher(data)
    reach = length - ANCHOR_BYTES
    place = first[:, None] + np.arange(reach + 1)
    # Of equal hashes the first is the anchor.
    origin = first + (hashes(place, place + ANCHOR_BYTES).view(np.int64) == gram[:, None]).argmax(axis=1) - reach
    low, high = (first - origin) // BLOCK_STRINGS, (last - origin) // BLOCK_STRINGS
    count = high - low + 1
    each = np.repeat(np.arange(len(first)), count)
    begin = origin[each] + BLOCK_STRINGS * (np.arange(len(each)) + np.repeat(low - np.cumsum(count) + count, count))
    a, b = np.maximum(begin, first[each]), np.minimum(begin + BLOCK_STRINGS - 1, last[each])
    return {"stretch": each, "first": a, "last": b,
            "core": hashes(begin + BLOCK_STRINGS - 1, begin + length).view(np.int64),
            "whole": hashes(a, b + length).view(np.int64)}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                             length: int = 200) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row: the size of the text in
    UTF-8, the bytes removed, the runs that they form, and the bytes left.

    Texts that are null or shorter than ``length`` lose nothing; a null text counts as
    empty.  Rows that are equal are repeats of each other.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("_text"),
                        F.xxhash64(id_col, text).alias("row"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "_text", SLICE_BYTES):
            found = stretches(data, offsets, length)
            base = offsets[found["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["gram"]), pa.array(found["whole"]), rows.column(2).take(pa.array(found["text"])),
                 *(pa.array((found[n] - base).astype(np.int32)) for n in ("first", "last"))],
                ["gram", "whole", "row", "first", "last"])

    every = texts.mapInArrow(find, "gram long, whole long, row long, first int, last int")
    # Counts are summed before they are sent, and joins can split an anchor that very many
    # texts share, so no task has to read all places of such an anchor.
    shared = (every.groupBy(F.col("gram").alias("_gram"))
              .agg(F.count("*").alias("_n"), (F.min("whole") != F.max("whole")).alias("differ"))
              .where("_n > 1").withColumn("many", F.col("_n") > GATHERED_PLACES).checkpoint())
    found = every.join(shared, F.col("gram") == F.col("_gram")).drop("_gram", "_n").checkpoint()
    kinds = (found.groupBy("gram", "whole").agg(
        F.count("*").alias("times"), *(F.first(c).alias(c) for c in ("differ", "many", "row", "first", "last"))).checkpoint())
    again = kinds.where("times > 1").select(F.col("gram").alias("_gram"), F.col("whole").alias("_whole"))
    whole = found.join(again, (F.col("gram") == F.col("_gram")) & (F.col("whole") == F.col("_whole")), "left_semi")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "_text", SLICE_BYTES):
            asked = rows.column(rows.schema.get_field_index("asked"))
            each, flat = owner(asked.offsets.to_numpy() - asked.offsets[0].as_py()), asked.flatten()
            gram, first, last = (flat.field(i) for i in range(3))
            a = offsets[each] + first.to_numpy()
            b = offsets[each] + last.to_numpy() + length
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [gram, rows.column(rows.schema.get_field_index("row")).take(pa.array(each)), first,
                 pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())],
                ["gram", "row", "first", "stretch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "gram", COMPARED_STRETCHES):
            data, offsets = column_bytes(part["stretch"].combine_chunks())
            count = np.diff(offsets) - length + 1
            each = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[each] + inner
            again, _ = repeated(SpanHasher(data)(start, start + length))
            each, inner = each[again], inner[again]
            hit, at = np.unique(each, return_index=True)
            upto = np.append(at[1:], len(each)) - 1
            first = part["first"].to_numpy()[hit]
            yield pa.RecordBatch.from_arrays(
                [part["row"].combine_chunks().take(pa.array(hit)), pa.array((first + inner[at]).astype(np.int32)),
                 pa.array((first + inner[upto] + length).astype(np.int32))] if len(hit) else
                [pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["row", "start", "end"])

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "_text", SLICE_BYTES):
            asked = rows.column(rows.schema.get_field_index("asked"))
            each, flat = owner(asked.offsets.to_numpy() - asked.offsets[0].as_py()), asked.flatten()
            gram, first, last = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            base = offsets[each]
            found = blocks(data, base + first, base + last, gram, length)
            size = found["last"] - found["first"] + 1
            upto = np.concatenate([[0], np.cumsum(size)])
            start = np.arange(upto[-1]) + np.repeat(found["first"] - upto[:-1], size)
            of = found["stretch"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["core"]), pa.array(found["whole"]),
                 rows.column(rows.schema.get_field_index("row")).take(pa.array(each[of])),
                 *(pa.array((found[n] - base[of]).astype(np.int32)) for n in ("first", "last")),
                 pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)),
                                          pa.array(SpanHasher(data)(start, start + length).view(np.int64)))],
                ["core", "whole", "row", "first", "last", "strings"])

    def around(anchors: Column) -> DataFrame:
        asked = (kinds.where(F.col("differ") & anchors).groupBy(F.col("row").alias("_row"))
                 .agg(F.collect_list(F.struct("gram", "first", "last")).alias("asked")))
        return texts.join(asked, F.col("row") == F.col("_row"))

    edges = (around(~F.col("many")).mapInArrow(cut_out, "gram long, row long, first int, stretch binary")
             .repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "row long, start int, end int"))
    parts = around(F.col("many")).mapInArrow(
        hash_blocks, "core long, whole long, row long, first int, last int, strings array<long>").checkpoint()
    alike = (parts.groupBy(F.col("core").alias("_core"))
             .agg(F.count("*").alias("_n"), (F.min("whole") != F.max("whole")).alias("differ")).where("_n > 1"))
    parts = parts.join(alike, F.col("core") == F.col("_core"))
    copied = parts.groupBy(F.col("whole").alias("_whole")).agg(F.count("*").alias("_n")).where("_n > 1").select("_whole")
    whole = whole.select("row", "first", "last").unionByName(
        parts.join(copied, F.col("whole") == F.col("_whole"), "left_semi").select("row", "first", "last"))
    strings = (parts.where("differ").groupBy("core", "whole").agg(F.first(F.struct("row", "first", "strings")).alias("one"))
               .select("one.row", "one.first", F.posexplode("one.strings").alias("place", "string"))
               .select("string", "row", (F.col("first") + F.col("place")).alias("start")))
    twice = strings.groupBy(F.col("string").alias("_string")).agg(F.count("*").alias("_n")).where("_n > 1")
    common = strings.join(twice, F.col("string") == F.col("_string"), "left_semi")
    spans = (whole.select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
             .unionByName(edges).unionByName(common.select("row", "start", (F.col("start") + length).alias("end")))
             .groupBy(F.col("row").alias("_row"))
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "_text", SLICE_BYTES):
            change = np.zeros(len(data) + 1, np.int64)
            spans = rows.column(rows.schema.get_field_index("spans"))
            base, flat = offsets[owner(spans.offsets.to_numpy() - spans.offsets[0].as_py())], spans.flatten()
            np.add.at(change, base + flat.field(0).to_numpy(), 1)
            np.add.at(change, base + flat.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            upto = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            begins[inner] = gone[inner]
            runs = np.concatenate([[0], np.cumsum(begins)])
            left = data[~gone].tobytes()
            cut = (offsets - upto[offsets]).tolist()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(upto[offsets])),
                 pa.array(np.diff(runs[offsets])), pa.array([left[a:b] for a, b in zip(cut, cut[1:])], pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    number = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return (texts.join(spans, F.col("row") == F.col("_row"), "left").mapInArrow(
        remove, StructType([StructField("id", texts.schema["id"].dataType), *number, StructField("kept", BinaryType())]))
        .withColumnRenamed("id", id_col))
