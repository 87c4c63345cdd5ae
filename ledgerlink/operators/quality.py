"""Validation, redelivery removal and lateness of the card stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.keys import is_valid_amount, is_valid_key
from ledgerlink.operators.ordered import DEFAULT_ROWS_PER_BLOCK, prefix_aggregate

LATE_AFTER_SECONDS = 600


def rejection_reason(key: str = "iban", amount: str = "amount") -> Column:
    """``bad_iban`` when the key is not exactly 24 ASCII digits, else ``bad_amount``
    when the amount is null or outside 0..4999, else null (the row is valid)."""
    return (F.when(~is_valid_key(key), F.lit("bad_iban"))
            .when(~is_valid_amount(amount), F.lit("bad_amount")))


def drop_redelivered(events: DataFrame, id_col: str = "seq") -> DataFrame:
    """One row per ``id_col``: redelivered copies share it and are identical.

    Works on batches and streams (on a stream it keeps the seen ids in state).
    """
    return events.dropDuplicates([id_col])


def rejected(events: DataFrame) -> DataFrame:
    """Invalid card rows once per seq, with ``reason``."""
    return (events.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["seq"]))


def with_high_mark(events: DataFrame, order: str = "seq", ts: str = "event_ts",
                   width: int | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   first_flag: str | None = None) -> DataFrame:
    """Add ``high_mark``: the largest ``ts`` among rows with a smaller ``order``
    (null for the first row).  ``first_flag`` names an optional column that is
    true on one row per ``order`` value (to skip redelivered copies)."""
    return prefix_aggregate(events, F.col(ts), "high_mark", order=order, how="max",
                            width=width, rows_per_block=rows_per_block,
                            first_flag=first_flag)


def late_rows(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS,
              width: int | None = None) -> DataFrame:
    """Distinct-seq rows more than ``late_after_seconds`` behind their high mark,
    with ``high_mark`` and ``lag_seconds``.

    Copies share their original's seq and event time, so they cannot change any
    high mark: marks are computed over all rows in one pass that also keeps one
    row per seq, without a separate shuffle to remove copies.
    """
    lag = (F.unix_micros("high_mark") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (with_high_mark(events, width=width, first_flag="_first")
            .where(F.col("_first")).drop("_first")
            .withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > F.lit(float(late_after_seconds))))
