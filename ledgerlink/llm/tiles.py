"""Compare all rows of a group with each other without holding the group in one task.

Rows carry a band, chosen so that rows that can match lie in the same band or in
neighbouring ones.  Bands are cut into blocks, and a tile is one block, or two that have
to be compared.  A row travels to every tile that its block is part of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_tiles(rows: DataFrame, group: str, band: str, key: str, block_rows: int) -> DataFrame:
    """Repeat rows for their tiles: adds ``tile``, ``side`` (0 or 1) and ``within`` (whether
    all rows of the tile are compared, or only those of side 0 with those of side 1).  Any
    two rows of a group in the same band or in neighbouring ones are compared in one tile.
    The rows of a tile follow each other in a partition.
    """
    counts = rows.groupBy(F.col(group).alias("_group"), F.col(band).alias("_band")).agg(F.count("*").alias("_n"))
    blocks = (counts.groupBy("_group").agg(
        F.sum("_n").alias("_total"), F.map_from_entries(F.collect_list(F.struct(
            "_band", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))).alias("_blocks")))
    own = F.col(band)

    def tile(low, kind, i, j, side):
        return F.struct(F.xxhash64(F.col(group), low, F.lit(kind), i, j).alias("tile"),
                        side.cast("int").alias("side"),
                        ((i == j) & F.lit(kind == 0)).alias("within"))

    def blocks_of(x):
        return F.sequence(F.lit(0), F.coalesce(F.try_element_at("_blocks", x), F.lit(0)) - 1, F.lit(1))

    def exists(x):
        return F.map_contains_key("_blocks", x)

    none = F.array().cast("array<struct<tile:bigint,side:int,within:boolean>>")
    i = F.col("_block")
    zero = F.lit(0)
    large = F.concat(
        F.transform(blocks_of(own), lambda j: tile(own, 0, F.least(i, j), F.greatest(i, j), i > j)),
        F.when(exists(own + 1), F.transform(blocks_of(own + 1), lambda j: tile(own, 1, i, j, zero))).otherwise(none),
        F.when(exists(own - 1), F.transform(blocks_of(own - 1), lambda j: tile(own - 1, 1, j, i, F.lit(1)))).otherwise(none))
    placed = rows.join(blocks, F.col(group) == F.col("_group")).withColumn(
        "_block", F.pmod(F.xxhash64(key), F.try_element_at("_blocks", own)).cast("int"))
    small = F.array(tile(zero, 0, zero, zero, zero))
    return (placed.select(*rows.columns, F.inline(F.when(F.col("_total") <= block_rows, small).otherwise(large)))
            .repartition("tile").sortWithinPartitions("tile", "side"))


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile at a time, from batches sorted by ``tile``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column(batch.schema.get_field_index("tile")).to_numpy()
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column(held[-1].schema.get_field_index("tile"))[0].as_py() != tile[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, with no key in two of them."""
    held: list[pa.RecordBatch] = []
    for piece in (batch.slice(first, rows) for batch in batches for first in range(0, batch.num_rows, rows)):
        held.append(piece)
        if sum(b.num_rows for b in held) < rows:
            continue
        part = pa.Table.from_batches(held)
        keys = part[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield part.slice(0, cut)
        held = part.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


class Groups:
    """Rows of a tile that are linked, by a number that linked rows share."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def join(self, i: int, others: np.ndarray) -> np.ndarray:
        """Link row ``i`` to others; returns one of them for each group that was joined."""
        own = self.of[i]
        found, first = np.unique(self.of[others], return_index=True)
        new = found != own
        if new.any():
            self.of[np.isin(self.of, found[new])] = own
        return others[first[new]]
