"""Account versions: duplicates per key and a validity history (slowly changing
dimension, type 2) ordered by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.ordered import DEFAULT_ROWS_PER_BLOCK, prefix_aggregate


def distinct_versions(accounts: DataFrame, key: str = "iban") -> DataFrame:
    """Account rows with a non-null key, redelivered copies (same seq) collapsed."""
    return accounts.where(F.col(key).isNotNull()).dropDuplicates(["seq"])


def key_duplicates(accounts: DataFrame, key: str = "iban") -> DataFrame:
    """Keys with at least two versions: ``versions``, ``distinct_identifiers``
    (non-null), and the identifiers at the first and last seq."""
    first = F.min(F.struct(F.col("seq").alias("s"), F.col("identifier").alias("i")))
    last = F.max(F.struct(F.col("seq").alias("s"), F.col("identifier").alias("i")))
    return (distinct_versions(accounts, key)
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct("identifier").alias("distinct_identifiers"),
                 first.alias("_first"), last.alias("_last"))
            .where(F.col("versions") >= 2)
            .select(key, "versions", "distinct_identifiers",
                    F.col("_first.i").alias("first_identifier"),
                    F.col("_last.i").alias("last_identifier")))


def validity_history(accounts: DataFrame, key: str = "iban", width: int | None = None,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row per version: ``valid_from_seq``/``valid_from_ts`` of the row,
    ``valid_to_seq`` the next larger seq of the same key (null for the current
    version) and ``is_current``.  Equal consecutive identifiers stay separate."""
    versions = distinct_versions(accounts, key)
    nxt = prefix_aggregate(versions, F.col("seq"), "valid_to_seq", order="seq", keys=[key],
                           how="min", direction="after", width=width,
                           rows_per_block=rows_per_block)
    return nxt.select(key, "identifier", F.col("seq").alias("valid_from_seq"),
                      F.col("event_ts").alias("valid_from_ts"), "valid_to_seq",
                      F.col("valid_to_seq").isNull().alias("is_current"))
