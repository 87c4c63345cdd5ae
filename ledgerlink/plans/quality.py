"""Data-quality reports over the card stream: invalid rows, redeliveries,
lateness and a daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.keys import is_valid_amount, is_valid_key, repaired_key
from ledgerlink.functions.time import day_start
from ledgerlink.operators.enrich import last_wins_snapshot, lookup
from ledgerlink.operators.quality import (LATE_AFTER_SECONDS, drop_redelivered, late_rows,
                                          rejected, rejection_reason, with_high_mark)
from ledgerlink.session import work_dir
from ledgerlink.sources.sinks import read_route, write_routed
from ledgerlink.sources.tables import read_table


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_events")


# DuckDB form of the validation rule: 24 ASCII digits, amount in 0..4999.
_REASON_SQL = """CASE WHEN iban IS NULL OR NOT regexp_full_match(iban, '[0-9]{24}') THEN 'bad_iban'
            WHEN amount IS NULL OR amount < 0 OR amount > 4999 THEN 'bad_amount' END"""


def quarantine_bad_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows that fail validation, once per seq, with the reason."""
    return rejected(_cards(spark, data_dir)).select("seq", "event_ts", "iban", "amount", "reason")


QUARANTINE_BAD_CARD_EVENTS_SQL = f"""
SELECT DISTINCT seq, make_timestamp(epoch_us(event_ts)) AS event_ts, iban, amount,
       {_REASON_SQL} AS reason
FROM card_events WHERE ({_REASON_SQL}) IS NOT NULL
"""


def repair_quarantined_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card events set aside for a bad iban, once per seq, whose iban can be restored (white
    space and hyphens removed, lost zeros put back) to one that has an account; with that
    account's last identifier.  All others are written to a quarantine table."""
    taken = _cards(spark, data_dir).where(~is_valid_key("iban")).dropDuplicates(["seq"])
    snapshot = last_wins_snapshot(read_table(spark, data_dir, "accounts"))
    holds = F.col("_matched") & is_valid_amount("amount")
    routed = (lookup(taken.withColumnRenamed("iban", "raw_iban").withColumn("iban", repaired_key("raw_iban")), snapshot)
              .withColumn("route", F.when(holds, F.lit("output")).otherwise(F.lit("quarantine"))).drop("_matched"))
    path = work_dir(spark, "repaired_cards")
    write_routed(routed, "route", path)
    return read_route(spark, path, routed.drop("route").schema, "route", "output",
                      ["seq", "event_ts", "raw_iban", "iban", "amount", "identifier"])


REPAIR_QUARANTINED_CARDS_SQL = """
WITH bad AS (
  SELECT DISTINCT seq, event_ts, iban AS raw_iban, amount,
         regexp_replace(iban, '[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}-]', '', 'g') AS k
  FROM card_events WHERE iban IS NULL OR NOT regexp_full_match(iban, '[0-9]{24}')),
last AS (SELECT iban, arg_max(struct_pack(i := identifier), seq).i AS identifier FROM accounts GROUP BY iban)
SELECT seq, make_timestamp(epoch_us(event_ts)) AS event_ts, raw_iban, last.iban, amount, identifier
FROM bad JOIN last ON regexp_full_match(k, '[0-9]{1,24}') AND lpad(k, 24, '0') = last.iban
WHERE amount BETWEEN 0 AND 4999
"""


def drop_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seq: redelivered copies removed, repeated ibans kept."""
    return drop_redelivered(_cards(spark, data_dir))


DROP_REDELIVERED_EVENTS_SQL = """
SELECT DISTINCT seq, make_timestamp(epoch_us(event_ts)) AS event_ts, iban, amount
FROM card_events
"""


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows more than 10 minutes behind the event time already seen."""
    return late_rows(_cards(spark, data_dir)).select(
        "seq", "iban", "event_ts", "high_mark", "lag_seconds")


LATE_EVENTS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, iban, epoch_us(event_ts) AS us FROM card_events),
h AS (SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS hm FROM d)
SELECT seq, iban, make_timestamp(us) AS event_ts, make_timestamp(hm) AS high_mark,
       (hm - us) / 1e6 AS lag_seconds
FROM h WHERE hm - us > 600000000
"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows, distinct events, redeliveries, late rows, invalid keys
    and amounts, and null amounts.

    One pass computes every row's high mark and marks one row per seq, so all
    counts come from a single aggregate without a separate de-duplication."""
    cards = _cards(spark, data_dir)
    lag_us = F.unix_micros("high_mark") - F.unix_micros("event_ts")
    first = F.col("_first")
    late = first & F.coalesce(lag_us > LATE_AFTER_SECONDS * 1_000_000, F.lit(False))
    reason = rejection_reason()
    return (with_high_mark(cards, first_flag="_first")
            .groupBy(day_start("event_ts").alias("day_start"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(first, 1)).alias("events"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.count(F.when(first & (reason == "bad_iban"), 1)).alias("bad_iban"),
                 F.count(F.when(first & (reason == "bad_amount"), 1)).alias("bad_amount"),
                 F.count(F.when(first & F.col("amount").isNull(), 1)).alias("null_amount"))
            .select("day_start", "row_count", "events",
                    (F.col("row_count") - F.col("events")).alias("redelivered"),
                    "late", "bad_iban", "bad_amount", "null_amount"))


DAILY_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT seq, iban, amount, epoch_us(event_ts) AS us FROM card_events),
h AS (SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS hm, {_REASON_SQL} AS reason FROM d),
e AS (SELECT us - us % 86400000000 AS day, count(*) AS events,
             count(*) FILTER (WHERE hm - us > 600000000) AS late,
             count(*) FILTER (WHERE reason = 'bad_iban') AS bad_iban,
             count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount,
             count(*) FILTER (WHERE amount IS NULL) AS null_amount
      FROM h GROUP BY 1),
r AS (SELECT epoch_us(event_ts) - epoch_us(event_ts) % 86400000000 AS day, count(*) AS row_count
      FROM card_events GROUP BY 1)
SELECT make_timestamp(r.day) AS day_start, r.row_count, e.events,
       r.row_count - e.events AS redelivered, e.late, e.bad_iban, e.bad_amount, e.null_amount
FROM r JOIN e ON r.day = e.day
"""
