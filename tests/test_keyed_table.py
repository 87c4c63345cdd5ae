"""The keyed table that a stream keeps up to date."""

import pytest

from ledgerlink.sources.sinks import write_batch
from ledgerlink.streaming.keyed_state import KeyedStateTable

SCHEMA = "key string, seq long, value string"


def rows_of(spark, batch_id: int):
    """A large first batch, then small ones that update a few keys; the third comes late."""
    keys = range(1000) if batch_id == 0 else range(batch_id, batch_id + 3)
    seq = -1 if batch_id == 2 else batch_id
    return [(f"k{k}", seq, f"{k} in {batch_id}") for k in keys]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("keyed"))
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedStateTable(spark, path, schema, "key", "seq", fold=2)
    for batch_id in range(17):
        rows = spark.createDataFrame(rows_of(spark, batch_id), SCHEMA)
        if batch_id == 7:  # stopped after its rows, before it folded any run
            write_batch(rows, f"{path}/batches=1", batch_id)
        table.write(batch_id, rows)
        if batch_id == 11:  # replayed as a whole
            table.write(batch_id, rows)
    return path, schema, table


def latest(spark, last: int) -> dict:
    found = {}
    for batch_id in range(last + 1):
        for key, seq, value in rows_of(spark, batch_id):
            found[key] = max(found.get(key, (seq, value)), (seq, value))
    return found


def test_table_holds_the_latest_row_per_key(spark, written):
    path, schema, table = written
    for reader in (table, KeyedStateTable(spark, path, schema, "key", "seq")):
        rows = reader.read().collect()
        assert {r["key"]: (r["seq"], r["value"]) for r in rows} == latest(spark, 16) and len(rows) == 1000
    assert {r["key"]: (r["seq"], r["value"]) for r in table.read(last=9).collect()} == latest(spark, 9)


def test_rows_are_written_once_for_each_length_of_run(spark, written):
    path, _, table = written
    assert table.runs() == {1: {16}, 16: {15}}
    given = sum(len(rows_of(spark, b)) for b in range(17))
    stored = sum(spark.read.parquet(f"{path}/batches={n}").count() for n in (1, 2, 4, 8, 16))
    assert stored <= 5 * given


def test_empty_table(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedStateTable(spark, str(tmp_path / "none"), schema, "key", "seq")
    assert table.read().collect() == []
    table.write(0, spark.createDataFrame([], SCHEMA))
    assert table.read().collect() == []
