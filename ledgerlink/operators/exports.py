"""Daily account exports: per-file snapshots, day-over-day changes, and applying
the exports in date order to a keyed table per series.

A file's *series* is its name with the date (``YYYY-MM-DD``) removed; the files of
a series are ordered by that date.  Within one file a repeated iban takes the
identifier of its last line.  Keys and identifiers compare exactly, and two nulls
are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.time import MICROS
from ledgerlink.schemas import I, S, struct
from ledgerlink.session import work_dir
from ledgerlink.sources.csv_files import export_rows

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
STAGED = struct(("file_name", S), ("iban", S), ("identifier", S), ("series", S), ("step", I))


def series_of(file_name: str = "file_name"):
    return F.regexp_replace(F.col(file_name), DATE_PATTERN, "")


def file_snapshots(rows: DataFrame) -> DataFrame:
    """``file_name, iban, identifier``: one row per iban per file, last line wins."""
    last = F.max(F.struct(F.col("line_no").alias("n"), F.col("identifier").alias("i")))
    return (rows.groupBy("file_name", "iban").agg(last.alias("_l"))
            .select("file_name", "iban", F.col("_l.i").alias("identifier")))


def file_order(files: DataFrame) -> DataFrame:
    """One row per file of ``files`` (column ``file_name``): ``file_name, series,
    step`` (1 for the oldest file of its series) and ``prev_file`` (null for the
    oldest).  Pass every file, including those without a valid row."""
    files = (files.select("file_name").distinct()
             .withColumn("series", series_of())
             .withColumn("file_date", F.regexp_extract("file_name", DATE_PATTERN, 0)))
    w = Window.partitionBy("series").orderBy("file_date", "file_name")
    return files.select("file_name", "series", F.row_number().over(w).alias("step"),
                        F.lag("file_name").over(w).alias("prev_file"))


def file_changes(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file after the first of its series: ibans ``added``, ``removed`` or
    ``changed`` relative to the previous file, with old and new identifiers.
    ``files`` lists every file (default: the files that have rows)."""
    snaps = file_snapshots(rows)
    order = file_order(rows if files is None else files).where(F.col("prev_file").isNotNull()) \
        .select(F.col("file_name").alias("_cur"), F.col("prev_file").alias("_prev"))
    cur = snaps.join(order.select(F.col("_cur").alias("file_name")), "file_name") \
        .select(F.col("file_name").alias("_f"), F.col("iban").alias("_ci"),
                F.col("identifier").alias("new_identifier"))
    prev = snaps.join(order.withColumnRenamed("_prev", "file_name"), "file_name") \
        .select(F.col("_cur").alias("_g"), F.col("iban").alias("_pi"),
                F.col("identifier").alias("old_identifier"))
    both = cur.join(prev, (F.col("_f") == F.col("_g")) & F.col("_ci").eqNullSafe(F.col("_pi")),
                    "full_outer")
    change = (F.when(F.col("_g").isNull(), F.lit("added"))
              .when(F.col("_f").isNull(), F.lit("removed"))
              .when(~F.col("old_identifier").eqNullSafe(F.col("new_identifier")),
                    F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.coalesce("_f", "_g").alias("file_name"),
                    F.when(F.col("_f").isNull(), F.col("_pi")).otherwise(F.col("_ci")).alias("iban"),
                    "change", "old_identifier", "new_identifier"))


def apply_export(table: DataFrame, export: DataFrame,
                 series: DataFrame | None = None) -> DataFrame:
    """Apply one export file per series to the keyed table.

    ``table`` has ``series, iban, identifier, since_file``; ``export`` has
    ``series, file_name, iban, identifier`` (at most one file per series, one row
    per iban).  For every series in ``export`` the table's rows are replaced by the
    file's: new ibans are inserted, vanished ibans deleted, and ``since_file`` is
    kept where the identifier is unchanged and set to this file otherwise.
    Applying the same file twice leaves the table unchanged.  ``series`` lists the
    series the files belong to (default: those with rows in ``export``); a listed
    series without rows is emptied.
    """
    touched = (export if series is None else series).select("series").distinct()
    untouched = table.join(touched, "series", "left_anti")
    old = table.select(F.col("series").alias("_s"), F.col("iban").alias("_i"),
                       F.col("identifier").alias("_old"), F.col("since_file").alias("_since"))
    joined = export.join(old, (F.col("series") == F.col("_s")) & F.col("iban").eqNullSafe(F.col("_i")),
                         "left")
    keep = F.col("_s").isNotNull() & F.col("identifier").eqNullSafe(F.col("_old"))
    updated = joined.select("series", "iban", "identifier",
                            F.when(keep, F.col("_since")).otherwise(F.col("file_name"))
                            .alias("since_file"))
    return untouched.unionByName(updated)


def merge_exports(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Fold every export into the keyed table in date order (one step per file
    generation, all series at once), checkpointing the table after each step.  The
    exports are written once, a folder for each step, so a step reads only its own.
    ``files`` lists every file (default: the files that have rows); a file without
    rows empties its series."""
    spark = rows.sparkSession
    folder = work_dir(spark, "export-steps")
    order = file_order(rows if files is None else files).checkpoint()
    steps = order.agg(F.max("step")).first()[0] or 0
    (file_snapshots(rows).join(order.select("file_name", "series", "step"), "file_name")
     .write.partitionBy("step").parquet(folder))
    staged = spark.read.schema(STAGED).parquet(folder)
    table = spark.createDataFrame([], struct(("series", S), ("iban", S), ("identifier", S), ("since_file", S)))
    for step in range(1, steps + 1):
        export = staged.where(F.col("step") == step).drop("step")
        series = order.where(F.col("step") == step).select("series")
        table = apply_export(table, export, series).checkpoint()
    return table.select("series", "iban", "identifier", "since_file")


def enrich_from_exports(cards: DataFrame, classified: DataFrame) -> DataFrame:
    """Cards whose iban is in an export file current on the UTC day of their event time, with
    ``identifier`` and ``file_name``.

    ``classified`` comes from :func:`~ledgerlink.sources.csv_files.split_lines`.  The first
    YYYY-MM-DD in a file's name is its date, the rest of the name its series; in each series
    the latest file dated on or before the day is current, also if it has no valid line.  An
    iban takes its last line in a file, and among files the latest date, then the largest
    name.  Files without a date are not used.
    """
    day = F.regexp_extract("file_name", DATE_PATTERN, 0)
    at = F.instr(F.col("file_name"), F.col("_day"))
    series = F.concat(F.substring(F.col("file_name"), F.lit(1), at - 1),
                      F.substring(F.col("file_name"), at + 10, F.length("file_name")))
    files = (classified.select("file_name").distinct().withColumn("_day", day).where("_day != ''")
             .select("file_name", F.try_to_date("_day").alias("_from"), series.alias("_series"))
             .where(F.col("_from").isNotNull())
             .withColumn("_until", F.lead("_from").over(Window.partitionBy("_series").orderBy("_from", "file_name"))))
    entries = (export_rows(classified).where(F.col("iban").isNotNull()).groupBy("file_name", "iban")
               .agg(F.max(F.struct("line_no", "identifier")).alias("_last")))
    # Days that have cards: one row per day, so the files current on each are few as well.
    card_day = F.date_from_unix_date(F.floor(F.unix_micros("event_ts") / MICROS["day"]).cast("int"))
    days = cards.select(card_day.alias("_card_day")).distinct()
    current = days.join(files, (F.col("_from") <= F.col("_card_day"))
                        & (F.col("_until").isNull() | (F.col("_card_day") < F.col("_until"))))
    best = F.max(F.struct("_from", "file_name", F.col("_last.identifier").alias("identifier"))).alias("_best")
    found = entries.join(current, "file_name").groupBy("_card_day", "iban").agg(best)
    return (cards.withColumn("_card_day", card_day).join(found, ["_card_day", "iban"])
            .select("seq", "iban", "amount", "_best.identifier", "_best.file_name"))
