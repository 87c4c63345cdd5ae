"""Read the input tables, as batches or as streams, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlink.schemas import TABLES


# A long backlog is read over several micro-batches of at most this many files.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of table ``name``: the folder ``<data_dir>/<name>.parquet``
    when it is one (a table written by Spark, or a folder receiving new files),
    else the single file of that name in ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Streaming read of a folder of files, oldest first; with
    ``max_files_per_trigger=1`` each file becomes one micro-batch (an ordered replay)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def register(df: DataFrame, name: str) -> DataFrame:
    """Name a batch or streaming DataFrame so SQL can refer to it; returns the
    DataFrame read back by that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stream_csv(spark: SparkSession, path: str, schema: StructType, delimiter: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of comma-separated files as an append stream with a declared
    schema and the strict CSV rules (header skipped, no quoting, malformed rows
    fail the query)."""
    reader = (spark.readStream.schema(schema)
              .options(header=True, sep=delimiter, quote="", escape="", mode="FAILFAST",
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Project an insert-only batch or streaming result onto a record schema
    (columns by name, types cast), as a typed append stream for a sink."""
    return df.to(schema)
