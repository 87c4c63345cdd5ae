"""The operators applied to whole tables, as functions of ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name.  Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.chat import format_conversations, read_conversations
from ledgerlink.llm.embeddings import duplicate_vectors
from ledgerlink.llm.encoding import encode_texts
from ledgerlink.llm.html_text import train_extractor, with_main_text
from ledgerlink.llm.jaccard import near_duplicates
from ledgerlink.llm.mixing import mix_sources
from ledgerlink.llm.passages import remove_repeated_passages
from ledgerlink.llm.phrases import collocations
from ledgerlink.llm.quality import with_quality
from ledgerlink.llm.secrets import with_secrets
from ledgerlink.llm.token_counts import count_tokens
from ledgerlink.llm.toxicity import train_toxicity, with_toxicity
from ledgerlink.llm.whitening import fit_whitening, whiten

#: Weights of the sources in order of their names, repeated as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: The longest text, in tokens, that fits a training sequence.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure a model on it: one in five."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return (with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    coded = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), word_tokenizer())
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    sized = table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, word_tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: numbers by kind, and where they stand."""
    found = with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document enter a mix of the sources by weight."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return with_quality(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return duplicate_vectors(table(spark, data_dir, "embeddings"), threshold=0.98)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4, similarity=0.85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    return with_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again."""
    return remove_repeated_passages(table(spark, data_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: What :func:`phrase_collocations` returns, counted phrase by phrase in SQL.
COLLOCATIONS_SQL = (Path(__file__).parent / "collocations.sql").read_text(encoding="utf-8")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents")).withColumnRenamed("group", "lang")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, read the texts back, and sum up what they hold: turns
    with a digest of roles and texts, what is learned, and the length of the formatted text."""
    back = read_conversations(format_conversations(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learned_text").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned_text").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four whitened coordinates of largest variance of every embedding."""
    rows = table(spark, data_dir, "embeddings")
    return whiten(rows, fit_whitening(rows))
