"""Mix the documents of several sources so that each holds its share of all words.

The order is that of weighted fair queueing.  The documents of a source are shuffled by a
hash, and a document leaves at the virtual time (words of its source up to and including
it) / (words that the source shall contribute), counted to its middle word, so that the
last document of a source is taken if most of it fits.  A source that shall contribute more words
than it has is gone through again, ``max_passes`` times at most.  All documents are then
taken in order of their times until the budget of words is used up.

Running totals are computed in two steps, over buckets of the hash (or of the time) and
inside each bucket, so no task holds all rows of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root

#: Buckets for running totals: a source of ten billion documents has 2.4 million in each.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_passes: int = 3) -> DataFrame:
    """Words that each source shall contribute, for rows ``source, source_size``.

    Sources in order of their names, null last, have the given weights, repeated as
    needed, and share the sum of all sizes in proportion.  No target exceeds
    ``max_passes`` times the source's size; what is above goes to the others by weight.
    Adds ``place`` (1 for the first source) and ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = (totals.withColumn("place", place)
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("_most", F.col("source_size") * float(max_passes)))
    # The sources that reach their limit are those with the smallest limit for their
    # weight: each is judged by what the ones before it leave to the rest.
    every = Window.partitionBy()
    before = Window.orderBy(F.col("_most") / F.col("_weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), none))
             / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), none)))
    judged = listed.withColumn("_level", level).withColumn(
        "_full", F.col("_level") * F.col("_weight") >= F.col("_most"))
    rest = F.max(F.when(~F.col("_full"), F.col("_level"))).over(every)
    return judged.withColumn("target", F.when(F.col("_full"), F.col("_most"))
                             .otherwise(rest * F.col("_weight"))).select("source", "source_size", "place", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...], max_passes: int = 3, id_col: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """One row per document: its id, ``size`` (words), ``source_size``, ``target`` (words
    its source shall contribute) and ``taken``, the words that the mix takes from it, with
    repeats.  Documents without words take part with nothing.  The same rows give the same
    mix again; rows equal in id, source and size are interchangeable.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(F.col(id_col), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_order"))
    sized = sized.withColumn("_bucket", F.shiftrightunsigned("_order", 52)).checkpoint()
    sums = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, max_passes)
    by_bucket = Window.partitionBy("place").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sums.withColumnRenamed("source", "_source")
               .join(targets, F.col("_source").eqNullSafe(F.col("source")))
               .select("_source", F.col("_bucket").alias("_of"), "place", "source_size", "target",
                       F.coalesce(F.sum("_sum").over(by_bucket), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("place", "_bucket").orderBy("_order", id_col, "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (sized.join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
              .withColumn("_done", F.col("_before") + F.sum("size").over(inside)))
    passes = F.array(*[F.when((F.col("size") > 0) & (F.col("target") > 0),
                              (F.col("_done") - F.col("size") / 2 + F.col("source_size") * i) / F.col("target"))
                       for i in range(max_passes)])
    timed = queued.select(id_col, "size", "source_size", "target", passes.alias("_times")).checkpoint()
    last = _last_time(timed)
    taken = F.size(F.filter("_times", lambda t: t <= F.lit(last)))
    return timed.select(id_col, "size", "source_size", "target", (F.col("size") * taken).cast("long").alias("taken"))


def _last_time(timed: DataFrame) -> float:
    """The latest time up to which the documents taken fit into the sum of all sizes."""
    budget = timed.agg(F.sum("size")).first()[0] or 0
    # Targets add up to the budget, so it is used up near time 1.
    times = (timed.select("size", F.explode("_times").alias("time")).where(F.col("time") < 2)
             .withColumn("slot", F.floor(F.col("time") * BUCKETS)))
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (times.groupBy("slot").agg(F.sum("size").alias("words"), F.max("time").alias("time"))
             .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))))
    cut = slots.where(F.col("before") + F.col("words") > budget).orderBy("slot").first()
    if cut is None:
        return 2.0
    upto = Window.orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = (times.where(F.col("slot") == cut["slot"]).groupBy("time").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(upto) + cut["before"])
            .where(F.col("total") <= budget).agg(F.max("time")).first()[0])
    return fits if fits is not None else cut["slot"] / BUCKETS - 1e-12
