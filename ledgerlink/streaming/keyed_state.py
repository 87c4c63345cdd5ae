"""A table of the latest row per key, kept up to date by the micro-batches of a stream.

Each batch adds a *run*: its own latest row per key.  When ``fold`` runs of one length have come
together, they are folded into a run of ``fold`` times that length, which readers take in their
place.  So a row is written again only once for each length, whatever the size of the table:
after ``n`` batches ``1 + log(n, fold)`` times at most.  A reader merges fewer than ``fold`` runs
of each length.

Runs are never changed or deleted, and a run is there for readers once it is committed
(:func:`~ledgerlink.sources.sinks.write_batch`).  A replayed batch skips the runs that its first
attempt committed and adds those that are missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlink.sources.sinks import BATCH_COLUMN, committed_batches, folder_names, read_batches, write_batch

RUN_FOLDER = "batches="


class KeyedStateTable:
    """Latest row per ``key`` (largest ``order``) stored under ``path``.  ``fold`` may differ
    between the sessions that write and read the table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 order: str, fold: int = 16):
        if fold < 2:
            raise ValueError("at least two runs are folded into one")
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.fold = key, order, fold

    def _latest(self, df: DataFrame) -> DataFrame:
        cols = [c for c in self.schema.names if c != self.key]
        best = F.max(F.struct(self.order, *[c for c in cols if c != self.order])).alias("_l")
        return df.groupBy(self.key).agg(best).select(self.key, *[f"_l.{c}" for c in cols])

    def _folder(self, length: int) -> str:
        return f"{self.path}/{RUN_FOLDER}{length}"

    def runs(self, first: int = 0, last: int | None = None) -> dict[int, set[int]]:
        """The longest runs that together hold the batches from ``first`` to ``last`` (by default
        the newest): for each length in batches, the last batch of each run."""
        lengths = [int(name.removeprefix(RUN_FOLDER)) for name in folder_names(self.spark, self.path)
                   if name.startswith(RUN_FOLDER)]
        ends = {length: set(committed_batches(self.spark, self._folder(length))) for length in sorted(lengths)}
        at = max((end for found in ends.values() for end in found), default=-1) if last is None else last
        chosen: dict[int, set[int]] = {}
        while at >= first:
            length = max((n for n, found in ends.items() if at in found and at - n + 1 >= first), default=None)
            if length is not None:
                chosen.setdefault(length, set()).add(at)
            at -= length or 1
        return chosen

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """The latest row per key over the batches from ``first`` to ``last``, by default all."""
        parts = [read_batches(self.spark, self._folder(length), self.schema, only=ends.__contains__)
                 for length, ends in self.runs(first, last).items()]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(reduce(DataFrame.unionByName, parts).drop(BATCH_COLUMN))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Record the rows of a batch, any number per key, and fold the runs that it completes."""
        write_batch(self._latest(rows), self._folder(1), batch_id)
        length = self.fold
        while (batch_id + 1) % length == 0:
            write_batch(self.read(batch_id - length + 1, batch_id), self._folder(length), batch_id)
            length *= self.fold
