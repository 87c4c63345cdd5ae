"""Prepare a table of documents for training a language model, in five stages.

Each stage takes what the one before it kept and is written as Parquet before the next
one starts, so a failure costs one stage.  Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.encoding import encode_texts
from ledgerlink.llm.jaccard import near_duplicates
from ledgerlink.llm.mixing import mix_sources
from ledgerlink.llm.queries import SOURCE_WEIGHTS, held_out, table, word_tokenizer
from ledgerlink.llm.secrets import with_secrets
from ledgerlink.llm.toxicity import train_toxicity, with_toxicity
from ledgerlink.session import work_dir


def by_place(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The rows with columns named for their places, and these names by the old ones: no
    column of the table can then clash with one that a stage adds."""
    names = {name: f"_column{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.  Texts that are null or
    empty stay."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    rows, of = by_place(docs)
    clean = with_toxicity(rows, train_toxicity(docs, labels), text=of["text"], below=0.5)
    return clean.select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word
    shingles.  Texts without words are no duplicates.  Rows of one id count as one document;
    a row without an id is left out."""
    groups = near_duplicates(docs, words=5, similarity=0.8)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_first"))
    rows, of = by_place(docs)
    kept = rows.join(first, F.col(of["doc_id"]) == F.col("_first"), "left_semi").dropDuplicates([of["doc_id"]])
    return kept.toDF(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    rows, of = by_place(docs)
    hidden = with_secrets(rows, text=of["text"], redacted=of["text"])
    if "n_chars" in of:
        hidden = hidden.withColumn(of["n_chars"], F.char_length(of["text"]).cast(docs.schema["n_chars"].dataType))
    return hidden.select(rows.columns).toDF(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source holds its share of all words.
    Documents without words are left out, and so are rows without an id.  Rows of one id are
    repeated alike, as often as the one that the mix takes most."""
    mixed = (mix_sources(docs, SOURCE_WEIGHTS).where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    rows, of = by_place(docs)
    return (rows.join(mixed, F.col(of["doc_id"]) == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(rows.columns).toDF(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text and what they decode to: ``token_ids`` and ``decoded``,
    in place of columns that have these names."""
    return encode_texts(docs, word_tokenizer())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("secrets", hide_secrets),
          ("source mix", mix_by_source), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
