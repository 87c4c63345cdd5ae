"""Sinks: text lines, append tables, routed (split) writes and idempotent
per-micro-batch writes for ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How files of each format are compressed.  Joined rows repeat the values of both sides, and
#: their lines the labels too, so that they shrink to a small part.
COMPRESSION = {"parquet": "zstd", "text": "gzip"}

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (batch), in compressed files."""
    df.select(column).write.mode("errorifexists").text(path, compression=COMPRESSION["text"])


def write_routed(df: DataFrame, route: str, path: str) -> None:
    """Write ``df`` once, partitioned by the ``route`` column, so that several
    outputs (say, results and a quarantine) come from one pass over the input."""
    df.write.mode("errorifexists").partitionBy(route).parquet(path)


def read_route(spark: SparkSession, path: str, schema: StructType, route: str,
               value: str, columns: list[str]) -> DataFrame:
    """Read back one route of :func:`write_routed`; missing routes read as empty."""
    full = StructType(list(schema.fields)).add(route, "string")
    return (spark.read.schema(full).parquet(path)
            .where(F.col(route) == value).select(*columns))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    folder, fs = _folder(spark, path)
    return fs.exists(folder)


def _folder(spark: SparkSession, path: str):
    """A folder and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _record_folder(spark: SparkSession, path: str):
    """The folder of commit records below ``path``, and its file system."""
    return _folder(spark, f"{path}/_committed")


def _names(folder, fs) -> list[str]:
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    return _names(*_folder(spark, path))


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the complete rows of each batch written by :func:`write_batch`."""
    found: dict[int, str] = {}
    for batch, _, attempt in (name.partition("-") for name in _names(*_record_folder(spark, path))):
        found.setdefault(int(batch), f"{path}/{BATCH_COLUMN}={batch}/{ATTEMPT_COLUMN}={attempt}")
    return found


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> bool:
    """Write one micro-batch's rows below ``path`` exactly once.

    ``foreachBatch`` may replay a batch after a failure.  Each attempt writes to a folder of
    its own, and an empty file that names batch and attempt commits it afterwards.  Creating
    that file is the only step that has to be atomic, so object stores will do: no folder is
    renamed.  A committed batch is skipped; readers ignore what a broken attempt left, and
    nothing is deleted.  Returns whether rows were written.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex
    if batch_id in committed_batches(spark, path):
        return False
    writer = df.write.format(fmt).option("compression", COMPRESSION[fmt]).partitionBy(*partition_by)
    writer.save(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    folder, fs = _record_folder(spark, path)
    fs.mkdirs(folder)
    if not fs.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{batch_id}-{attempt}")):
        raise OSError(f"cannot commit batch {batch_id} in {path}")
    return True


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 only: Callable[[int], bool] | None = None) -> DataFrame:
    """Read the committed batches of :func:`write_batch`, or ``only`` those whose id passes, with
    their ``batch_id``."""
    full = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
    folders = [folder for batch, folder in committed_batches(spark, path).items() if only is None or only(batch)]
    if not folders:
        return spark.createDataFrame([], full)
    return (spark.read.schema(StructType(list(full.fields)).add(ATTEMPT_COLUMN, "string")).option("basePath", path)
            .format(fmt).load(folders).select(full.names))
