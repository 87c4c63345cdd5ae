"""Reports over the enrichment jobs' own log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.time import hour_start
from ledgerlink.operators.logs import error_keys, metric_readings, parse_records
from ledgerlink.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_log_lines")


def parse_job_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-tap and result lines parsed back into card and enriched records."""
    return parse_records(_log(spark, data_dir))


PARSE_JOB_LOG_RECORDS_SQL = """
WITH p AS (
  SELECT line_id, logged_at,
         CASE WHEN starts_with(message, 'cardEvent: iban=') THEN 'card'
              WHEN starts_with(message, 'cardAccountEnrichedElement: iban=') THEN 'enriched' END AS kind,
         CASE WHEN starts_with(message, 'cardEvent: iban=') THEN message[17:]
              WHEN starts_with(message, 'cardAccountEnrichedElement: iban=') THEN message[34:] END AS rest
  FROM job_log_lines),
q AS (SELECT *, strpos(rest, ' amount=') AS pos FROM p WHERE kind IS NOT NULL),
r AS (SELECT *, rest[1:pos - 1] AS iban, rest[pos + 8:] AS tail FROM q WHERE pos > 1)
SELECT * FROM (
SELECT line_id, make_timestamp(epoch_us(logged_at)) AS logged_at, kind, iban,
       TRY_CAST(CASE WHEN kind = 'card' THEN tail
                     ELSE regexp_extract(tail, '^(-?[0-9]+) identifier=', 1) END AS INTEGER) AS amount,
       CASE WHEN kind = 'enriched' THEN tail[strpos(tail, ' identifier=') + 12:] END AS identifier
FROM r
WHERE (kind = 'card' AND regexp_full_match(tail, '-?[0-9]+'))
   OR (kind = 'enriched' AND regexp_matches(tail, '^-?[0-9]+ identifier=', 's'))
) WHERE amount IS NOT NULL
"""


def parse_metric_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric reporter lines as a time series of readings."""
    return metric_readings(_log(spark, data_dir))


PARSE_METRIC_DUMP_LINES_SQL = """
SELECT line_id, make_timestamp(epoch_us(logged_at)) AS logged_at,
       regexp_extract(message, '^([^ ]+) = ', 1) AS metric,
       CAST(regexp_extract(message, ' = (-?[0-9]+(\\.[0-9]+)?)$', 1) AS DOUBLE) AS value
FROM job_log_lines
WHERE logger = 'enrich.metrics' AND regexp_full_match(message, '[^ ]+ = -?[0-9]+(\\.[0-9]+)?')
"""


def log_error_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """ibans named in missing-key and deadline lines, with counts and first/last times."""
    return (error_keys(_log(spark, data_dir))
            .groupBy("iban", "kind")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("first_at"),
                 F.max("logged_at").alias("last_at")))


LOG_ERROR_KEYS_SQL = """
WITH k AS (
  SELECT logged_at,
         CASE WHEN starts_with(message, 'key not found: ') THEN 'missing'
              WHEN starts_with(message, 'task failed: no account for iban ') THEN 'missing'
              WHEN starts_with(message, 'lookup deadline exceeded iban=') THEN 'deadline' END AS kind,
         CASE WHEN starts_with(message, 'key not found: ') THEN message[16:]
              WHEN starts_with(message, 'task failed: no account for iban ') THEN message[34:]
              WHEN starts_with(message, 'lookup deadline exceeded iban=') THEN message[31:] END AS rest
  FROM job_log_lines)
SELECT regexp_extract(rest, '^([^ \\r\\n]*)', 1) AS iban, kind, count(*) AS lines,
       make_timestamp(epoch_us(min(logged_at))) AS first_at,
       make_timestamp(epoch_us(max(logged_at))) AS last_at
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""


def reconcile_logged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iban, logged source events against logged results, where they differ."""
    counts = (parse_records(_log(spark, data_dir))
              .groupBy("iban")
              .agg(F.count(F.when(F.col("kind") == "card", 1)).alias("logged_cards"),
                   F.count(F.when(F.col("kind") == "enriched", 1)).alias("logged_results")))
    return (counts.where(F.col("logged_cards") != F.col("logged_results"))
            .withColumn("missing", F.col("logged_cards") - F.col("logged_results")))


RECONCILE_LOGGED_CARDS_SQL = f"""
WITH p AS ({PARSE_JOB_LOG_RECORDS_SQL})
SELECT iban, count(*) FILTER (WHERE kind = 'card') AS logged_cards,
       count(*) FILTER (WHERE kind = 'enriched') AS logged_results,
       count(*) FILTER (WHERE kind = 'card') - count(*) FILTER (WHERE kind = 'enriched') AS missing
FROM p GROUP BY iban
HAVING count(*) FILTER (WHERE kind = 'card') <> count(*) FILTER (WHERE kind = 'enriched')
"""


def meter_readings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and UTC hour: count, min, max, mean and last reading."""
    last = F.max(F.struct("logged_at", "line_id", "value"))["value"]
    return (metric_readings(_log(spark, data_dir))
            .groupBy("metric", hour_start("logged_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
                 last.alias("last_value")))


METER_READINGS_PER_HOUR_SQL = f"""
WITH r AS ({PARSE_METRIC_DUMP_LINES_SQL})
SELECT metric, make_timestamp(epoch_us(logged_at) - epoch_us(logged_at) % 3600000000) AS hour_start,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max_null(value, (logged_at, line_id)) AS last_value
FROM r GROUP BY 1, 2
"""


def log_levels_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per UTC hour, level and logger."""
    return (_log(spark, data_dir)
            .groupBy(hour_start("logged_at").alias("hour_start"), "level", "logger")
            .agg(F.count(F.lit(1)).alias("lines")))


LOG_LEVELS_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(logged_at) - epoch_us(logged_at) % 3600000000) AS hour_start,
       level, logger, count(*) AS lines
FROM job_log_lines GROUP BY 1, 2, 3
"""
