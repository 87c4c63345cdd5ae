"""Synthetic card events, generated in parallel.

Each key ``0..n-1`` appears in one consecutive run of rows.  The run length is
geometric with mean 1.25 (after every row the key repeats with probability 1/5),
and each row draws its own amount in ``0..4999``; repeated rows are separate
events, never duplicates.  Randomness is a hash of a seed and the row's identity,
so the output does not depend on partitioning, retries or the engine.

For a 32-bit hash ``h`` of the key, ``repeats = 1 + sum_{i=1..13} [h < 2^32 / 5^i]``:
the chance of at least ``i`` extra rows is ``5^-i``, capped at 14 rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.functions.keys import AMOUNT_BOUND, format_key, hash32

MAX_EXTRA_REPEATS = 13
# seq = SEQ_STRIDE * key + repeat keeps arrival order without a global sort.
SEQ_STRIDE = 16


def _events_from_keys(keys: DataFrame, seed: int) -> DataFrame:
    key = F.col("key")
    h = hash32(F.lit(str(seed)), F.lit("r"), key)
    extra = sum((h < F.lit((2 ** 32) // (5 ** i))).cast("int")
                for i in range(1, MAX_EXTRA_REPEATS + 1))
    return (keys
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(1) + extra)))
            .select((key * SEQ_STRIDE + F.col("repeat")).alias("seq"),
                    format_key(key).alias("iban"),
                    (hash32(F.lit(str(seed)), F.lit("a"), key, F.col("repeat"))
                     % AMOUNT_BOUND).cast("int").alias("amount")))


def generate_events(spark: SparkSession, num_keys: int, seed: int = 42,
                    num_partitions: int | None = None) -> DataFrame:
    """Card events ``(seq, iban, amount)`` for keys ``0..num_keys-1``.

    ``num_keys`` counts distinct keys, not rows (about 1.25 rows per key).
    ``num_keys <= 0`` gives no rows.
    """
    n = max(0, int(num_keys))
    keys = spark.range(0, n, numPartitions=num_partitions).withColumnRenamed("id", "key")
    return _events_from_keys(keys, seed)


def paced_event_stream(spark: SparkSession, num_keys: int, keys_per_batch: int,
                       seed: int = 42) -> DataFrame:
    """The same events as :func:`generate_events`, as a stream that delivers
    ``keys_per_batch`` keys per micro-batch.  Stop it with :func:`stop_when_exhausted`
    once all ``num_keys`` keys have been delivered."""
    keys = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", max(1, int(keys_per_batch)))
            .option("numPartitions", 1)
            .load()
            .select(F.col("value").alias("key"))
            .where(F.col("key") < F.lit(max(0, int(num_keys)))))
    return _events_from_keys(keys, seed)


def stop_when_exhausted(query: StreamingQuery, num_keys: int, keys_per_batch: int,
                        timeout_s: float = 600.0) -> None:
    """Stop a query fed by :func:`paced_event_stream` after the batch that delivers
    the last key has completed.  Raises :class:`TimeoutError` if that takes longer than
    ``timeout_s`` seconds."""
    import time

    needed = -(-max(0, int(num_keys)) // max(1, int(keys_per_batch)))
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        done = max((p["batchId"] for p in query.recentProgress), default=-1)
        if done + 1 >= needed:
            query.stop()
            return
        time.sleep(0.2)
    query.stop()
    raise TimeoutError(f"not all {num_keys} keys were delivered within {timeout_s:g} s")


def generated_events_sql(num_keys: int, seed: int = 42) -> str:
    """The same events as :func:`generate_events`, as DuckDB SQL."""
    terms = " + ".join(f"CASE WHEN h < {(2 ** 32) // (5 ** i)} THEN 1 ELSE 0 END"
                       for i in range(1, MAX_EXTRA_REPEATS + 1))
    return f"""
WITH k AS (SELECT range AS key FROM range({max(0, int(num_keys))})),
r AS (SELECT key, CAST('0x' || substr(md5('{seed}:r:' || key), 1, 8) AS BIGINT) AS h FROM k),
e AS (SELECT key, unnest(range(1, 2 + {terms})) AS rep FROM r)
SELECT key * {SEQ_STRIDE} + rep AS seq, lpad(CAST(key AS VARCHAR), 24, '0') AS iban,
       CAST(CAST('0x' || substr(md5('{seed}:a:' || key || ':' || rep), 1, 8) AS BIGINT)
            % {AMOUNT_BOUND} AS INTEGER) AS amount
FROM e
"""
