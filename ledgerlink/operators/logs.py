"""Parse the enrichment jobs' log lines back into records and readings.

Matching is case-sensitive and uses string positions rather than backtracking
patterns, so that an iban is exactly the text up to the *first* `` amount=``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.render import CARD_LABEL, ENRICHED_LABEL

METRICS_LOGGER = "enrich.metrics"
# Prefixes of the lookup failure lines and the kind each one names.
ERROR_PREFIXES = [
    ("key not found: ", "missing"),
    ("task failed: no account for iban ", "missing"),
    ("lookup deadline exceeded iban=", "deadline"),
]

_AMOUNT_SEP = " amount="


def _after(text: Column, prefix_len: int) -> Column:
    return F.substring(text, prefix_len + 1, 1 << 30)


def parse_records(log: DataFrame, card_label: str = CARD_LABEL,
                  enriched_label: str = ENRICHED_LABEL) -> DataFrame:
    """``line_id, logged_at, kind, iban, amount, identifier`` for every source-tap
    (``card``) and result (``enriched``) line; other lines give nothing."""
    msg = F.col("message")
    card_head, enriched_head = card_label + "iban=", enriched_label + "iban="
    is_card = msg.startswith(card_head)
    is_enriched = msg.startswith(enriched_head)
    rest = F.when(is_card, _after(msg, len(card_head))) \
        .when(is_enriched, _after(msg, len(enriched_head)))
    parsed = (log.where(is_card | is_enriched)
              .withColumn("_kind", F.when(is_card, F.lit("card")).otherwise(F.lit("enriched")))
              .withColumn("_rest", rest)
              .withColumn("_pos", F.locate(_AMOUNT_SEP, F.col("_rest")))
              .withColumn("_iban", F.expr("substring(_rest, 1, _pos - 1)"))
              .withColumn("_tail", F.expr(f"substring(_rest, _pos + {len(_AMOUNT_SEP)})")))
    card_ok = F.col("_tail").rlike(r"^-?[0-9]+\z")
    enriched_pat = r"(?s)^(-?[0-9]+) identifier=(.*)\z"
    enriched_ok = F.col("_tail").rlike(enriched_pat)
    amount_text = F.when(F.col("_kind") == "card", F.col("_tail")) \
        .otherwise(F.regexp_extract("_tail", enriched_pat, 1))
    return (parsed
            .where((F.col("_pos") > 1)
                   & F.when(F.col("_kind") == "card", card_ok).otherwise(enriched_ok))
            .withColumn("amount", amount_text.try_cast("int"))
            .where(F.col("amount").isNotNull())
            .select("line_id", "logged_at", F.col("_kind").alias("kind"),
                    F.col("_iban").alias("iban"), "amount",
                    F.when(F.col("_kind") == "enriched",
                           F.regexp_extract("_tail", enriched_pat, 2)).alias("identifier")))


_READING = r"^([^ ]+) = (-?[0-9]+(\.[0-9]+)?)\z"


def metric_readings(log: DataFrame, logger: str = METRICS_LOGGER) -> DataFrame:
    """``line_id, logged_at, metric, value`` for reporter lines ``<name> = <number>``."""
    msg = F.col("message")
    return (log.where((F.col("logger") == logger) & msg.rlike(_READING))
            .select("line_id", "logged_at",
                    F.regexp_extract(msg, _READING, 1).alias("metric"),
                    F.regexp_extract(msg, _READING, 2).cast("double").alias("value")))


def error_keys(log: DataFrame) -> DataFrame:
    """``iban, kind, line_id, logged_at`` for each missing-key or deadline line; the
    iban is the text after the prefix up to a space, a line break or the end."""
    msg = F.col("message")
    kind = F.lit(None).cast("string")
    rest = F.lit(None).cast("string")
    for prefix, name in reversed(ERROR_PREFIXES):
        kind = F.when(msg.startswith(prefix), F.lit(name)).otherwise(kind)
        rest = F.when(msg.startswith(prefix), _after(msg, len(prefix))).otherwise(rest)
    return (log.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(F.regexp_extract(rest, r"^([^ \r\n]*)", 1).alias("iban"), "kind",
                    "line_id", "logged_at"))
