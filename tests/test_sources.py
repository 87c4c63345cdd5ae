"""Generated events, the paced stream and the CSV readers."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlink.functions.keys import format_key, is_valid_key
from ledgerlink.sources.generate import (generate_events, generated_events_sql,
                                         paced_event_stream, stop_when_exhausted)
from tests.conftest import bag


# --------------------------------------------------------------------------- generator
def test_generator_counts_keys_not_rows(spark):
    events = generate_events(spark, 10_000)
    assert events.count() == 12_534
    assert events.select("iban").distinct().count() == 10_000
    first = {r.iban: r.amount for r in events.where("seq % 16 = 1 AND seq < 32").collect()}
    assert first == {format_key_text(0): 4352, format_key_text(1): 1549}
    assert events.where((F.col("amount") < 0) | (F.col("amount") > 4999)).count() == 0


def format_key_text(k: int) -> str:
    return str(k).zfill(24)


def test_generator_ignores_partitioning_and_matches_duckdb(spark):
    one = bag(generate_events(spark, 2_000, num_partitions=1).collect())
    many = bag(generate_events(spark, 2_000, num_partitions=7).collect())
    assert one == many
    assert bag(duckdb.sql(generated_events_sql(2_000)).fetchall()) == one


def test_generator_with_no_keys_is_empty(spark):
    assert generate_events(spark, 0).count() == 0
    assert generate_events(spark, -3).count() == 0


def test_paced_stream_delivers_the_generated_events(spark):
    stream = paced_event_stream(spark, 120, keys_per_batch=50)
    name = "paced_events_test"
    q = (stream.writeStream.format("memory").queryName(name)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="paced-")).start())
    stop_when_exhausted(q, 120, 50, timeout_s=120)
    assert bag(spark.table(name).collect()) == bag(generate_events(spark, 120).collect())


# --------------------------------------------------------------------------- expressions
def test_format_key_pads_and_keeps_null(spark):
    df = spark.createDataFrame([(7,), (None,)], "k long")
    assert [r[0] for r in df.select(format_key("k")).collect()] == ["0" * 23 + "7", None]


def test_key_validation(spark):
    keys = ["1" * 24, " " + "1" * 23, "1" * 23, "1" * 25, "1" * 23 + "a", "1" * 24 + "\n",
            "", None, "1" * 11 + "-" + "1" * 12]
    df = spark.createDataFrame([(k,) for k in keys], "iban string")
    assert [r[0] for r in df.select(is_valid_key("iban")).collect()] == \
        [True] + [False] * (len(keys) - 1)


# --------------------------------------------------------------------------- CSV
def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "accounts.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_register_and_scan_by_name(spark):
    from ledgerlink.sources.tables import register
    df = spark.createDataFrame([("01", "x")], "iban string, identifier string")
    assert register(df, "accounts_by_name").collect() == spark.table("accounts_by_name").collect()
    joined = spark.sql("SELECT a.identifier FROM accounts_by_name a WHERE a.iban = '01'")
    assert [r[0] for r in joined.collect()] == ["x"]


def test_command_line_writes_a_report(spark, data_root):
    from ledgerlink.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/levels"
    assert main(["log_levels_per_hour", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_every_report_explains_itself():
    from ledgerlink.plans import catalog
    missing = [name for name, fn in catalog().items() if not (fn.__doc__ or "").strip()]
    assert not missing
