"""Physical-plan properties: Python only where a callable needs it, scans read
only the columns they use, and per-key order windows are not keyed by iban alone."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from ledgerlink.plans import accounts
from ledgerlink.schemas import ACCOUNT
from ledgerlink.sources.tables import stream_csv, typed

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|"
                          r"PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_csv_folder_as_a_typed_stream(spark):
    folder = tempfile.mkdtemp(prefix="csv-stream-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("iban,identifier\n01,x\n02,\n")
    stream = typed(stream_csv(spark, folder, ACCOUNT), ACCOUNT)
    assert stream.isStreaming
    q = (stream.writeStream.format("memory").queryName("csv_stream_test")
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(tuple(r) for r in spark.table("csv_stream_test").collect()) == \
        [("01", "x"), ("02", None)]


def test_hot_iban_partition_is_split_when_the_join_shuffles(spark, data_root):
    """With broadcasting off, adaptive execution splits the hot iban's partition
    of the card side (skew thresholds scaled down to the test data)."""
    from ledgerlink.operators.enrich import enrich_join
    from ledgerlink.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="skew-")
    read_table(spark, data_dir, "card_events").repartition(8).write.parquet(
        f"{folder}/card_events.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = enrich_join(read_table(spark, folder, "card_events"),
                         read_table(spark, data_dir, "accounts"))
        rows = df.collect()
        plan = plan_of(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    expected = enrich_join(read_table(spark, data_dir, "card_events"),
                           read_table(spark, data_dir, "accounts")).count()
    assert len(rows) == expected


def test_work_dirs_live_under_the_sessions_checkpoint_folder(spark):
    from ledgerlink.session import checkpoint_root, work_dir
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/ledgerlink/job-") and first != second
    assert spark.range(3).checkpoint().count() == 3
