"""Find embeddings that point nearly the same way.

Vectors are turned into the axes of their principal components, so their first
coordinates hold most of what tells them apart.  Vectors that can match lie close on the
first axis, which gives the bands that tiles are cut from.  In a tile, products are summed
over leading coordinates first; the lengths of what is left of two vectors bound the rest
of their product, and a pair is dropped as soon as its cosine cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.tiles import Groups, tiles, to_tiles
from ledgerlink.operators.clusters import components
from ledgerlink.session import checkpoint_root


def _vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very small and large ones keep it."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Orthogonal axes by falling variance, from products summed over all vectors; what
    reaches the driver are ``dimension`` squared numbers."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_vectors(batch.column(0)))
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.select("vector").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(dimension * dimension)
    for row in cells:
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(dimension, dimension))[1][:, ::-1].copy()


def similar_vectors(unit: np.ndarray, turned: np.ndarray, threshold: float,
                    steps: tuple[int, ...] = (8, 24)) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (first < second) whose cosine is at least ``threshold``."""
    square = turned * turned
    first = min(steps[0], turned.shape[1])
    rest = np.sqrt(np.maximum(0, 1 - square[:, :first].sum(axis=1)))
    slack = 1e-9
    partial = turned[:, :first] @ turned[:, :first].T
    a, b = np.nonzero(np.triu(partial + rest[:, None] * rest[None, :] >= threshold - slack, 1))
    partial = partial[a, b]
    for start, end in zip((first, *steps[1:]), (*steps[1:], turned.shape[1])):
        if start >= end or not len(a):
            continue
        partial = partial + np.einsum("ij,ij->i", turned[a, start:end], turned[b, start:end])
        rest = np.sqrt(np.maximum(0, square[:, end:].sum(axis=1)))
        near = partial + rest[a] * rest[b] >= threshold - slack
        a, b, partial = a[near], b[near], partial[near]
    exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
    return a[exact], b[exact]


def duplicate_vectors(rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                      vector: str = "embedding", label: str = "label", block_rows: int = 512) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row.

    Vectors with the same label are linked if their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the row that has it.  Vectors that are null,
    empty, zero or hold a null or non-finite number link with nothing, nor do those
    without a label.  All vectors that can be linked must have one dimension.
    """
    checkpoint_root(rows.sparkSession)
    plain = rows.select(F.col(id_col).alias("id"), F.col(label).alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = plain.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors go on as one, with their number.
    different = (usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                 .checkpoint())
    dimension = different.agg(F.max(F.size("vector"))).first()[0]
    if dimension is None:
        return plain.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(different, dimension)
    width = math.sqrt(2 - 2 * threshold) * (1 + 1e-9) + 1e-12

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                along = _unit(_vectors(batch.column(3))) @ axes[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.floor(along / width).astype(np.int32))], [*batch.schema.names, "band"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            unit = _unit(_vectors(tile["vector"].combine_chunks()))
            names, copies, side = (tile[c].to_numpy() for c in ("first", "copies", "side"))
            a, b = similar_vectors(unit, unit @ axes, threshold)
            if not tile["within"][0].as_py():
                a, b = a[side[a] != side[b]], b[side[a] != side[b]]
            if not len(a):
                continue
            linked = np.bincount(a, copies[b], len(names)) + np.bincount(b, copies[a], len(names))
            groups, u, v = Groups(len(names)), [], []
            cut = np.searchsorted(a, np.arange(len(names) + 1))
            for i in np.flatnonzero(np.diff(cut)):
                joined = groups.join(i, b[cut[i]:cut[i + 1]])
                u += [i] * len(joined)
                v += joined.tolist()
            some = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([names[some], names[u]])), pa.array(np.concatenate([names[some], names[v]])),
                 pa.array(np.concatenate([linked[some], np.zeros(len(u))]).astype(np.int64))], ["u", "v", "links"])

    placed = different.select("first", "label", "copies", "vector").mapInArrow(
        place, "first long, label " + different.schema["label"].dataType.simpleString()
        + ", copies long, vector array<double>, band int")
    found = to_tiles(placed, "label", "band", "first", block_rows).mapInArrow(
        compare, "u long, v long, links long").checkpoint()
    links = found.groupBy(F.col("u").alias("_linked")).agg(F.sum("links").alias("_links"))
    joined = components(found.where("u != v").select("u", "v"))
    known = (different.join(links, F.col("first") == F.col("_linked"), "left")
             .join(joined, F.col("first") == F.col("node"), "left")
             .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                     (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_n"),
                     F.coalesce("component", "first").alias("_component")))
    component = F.coalesce("_component", "id")
    return (plain.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
