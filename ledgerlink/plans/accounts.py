"""Account-side reports: snapshots, duplicates, coverage between cards and
accounts, service staleness, identity clusters, spend per account and the
validity history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators.clusters import shared_value_clusters
from ledgerlink.operators.enrich import last_wins_snapshot
from ledgerlink.operators.history import key_duplicates, validity_history
from ledgerlink.operators.service import stale_identifiers
from ledgerlink.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _card_totals(cards: DataFrame) -> DataFrame:
    """Per non-null iban: card rows and the sum of non-null amounts (partial
    aggregation shrinks a hot iban to one row per task before any join)."""
    return (cards.where(F.col("iban").isNotNull())
            .groupBy("iban")
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.sum("amount").cast("long").alias("total_amount")))


# --------------------------------------------------------------------------- snapshot
def account_snapshot_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identifier per iban, from its row with the largest seq."""
    return last_wins_snapshot(_t(spark, data_dir, "accounts"))


ACCOUNT_SNAPSHOT_SQL = """
SELECT iban, arg_max_null(identifier, seq) AS identifier
FROM accounts WHERE iban IS NOT NULL GROUP BY iban
"""


def account_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ibans with several account versions: the join's fan-out and what last-wins discards."""
    return key_duplicates(_t(spark, data_dir, "accounts"))


ACCOUNT_KEY_DUPLICATES_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) seq, iban, identifier FROM accounts WHERE iban IS NOT NULL)
SELECT iban, count(*) AS versions, count(DISTINCT identifier) AS distinct_identifiers,
       arg_min_null(identifier, seq) AS first_identifier,
       arg_max_null(identifier, seq) AS last_identifier
FROM v GROUP BY iban HAVING count(*) >= 2
"""


def account_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account version with the arrival range during which it was current."""
    return validity_history(_t(spark, data_dir, "accounts"))


ACCOUNT_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) seq, event_ts, iban, identifier
           FROM accounts WHERE iban IS NOT NULL)
SELECT iban, identifier, seq AS valid_from_seq, event_ts AS valid_from_ts,
       lead(seq) OVER (PARTITION BY iban ORDER BY seq) AS valid_to_seq,
       lead(seq) OVER (PARTITION BY iban ORDER BY seq) IS NULL AS is_current
FROM v
"""


# --------------------------------------------------------------------------- coverage
def accounts_without_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """ibans with an account but no card event (the join drops them silently)."""
    accounts = _t(spark, data_dir, "accounts")
    card_keys = _t(spark, data_dir, "card_events").select("iban").distinct()
    latest = F.max(F.struct(F.col("seq").alias("s"), F.col("identifier").alias("i")))
    return (accounts.where(F.col("iban").isNotNull())
            .groupBy("iban")
            .agg(latest.alias("_l"), F.countDistinct("seq").alias("versions"))
            .join(card_keys, "iban", "left_anti")
            .select("iban", F.col("_l.i").alias("identifier"), "versions"))


ACCOUNTS_WITHOUT_CARDS_SQL = """
SELECT a.iban, arg_max_null(a.identifier, a.seq) AS identifier,
       count(DISTINCT a.seq) AS versions
FROM accounts a
WHERE a.iban IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_events c WHERE c.iban = a.iban)
GROUP BY a.iban
"""


def unmatched_card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card ibans (null included) with no account row: where the strict lookup
    fails and the join drops events."""
    account_keys = _t(spark, data_dir, "accounts").select("iban").distinct()
    return (_t(spark, data_dir, "card_events")
            .groupBy("iban")
            .agg(F.count(F.lit(1)).alias("cards"), F.min("seq").alias("first_seq"))
            .join(account_keys, "iban", "left_anti"))


UNMATCHED_CARD_KEYS_SQL = """
SELECT c.iban, count(*) AS cards, min(c.seq) AS first_seq
FROM card_events c
WHERE c.iban IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.iban = c.iban)
GROUP BY c.iban
"""


def join_fanout_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iban on both sides: card rows, account rows and the pairs they join to."""
    cards = (_t(spark, data_dir, "card_events").where(F.col("iban").isNotNull())
             .groupBy("iban").agg(F.count(F.lit(1)).alias("cards")))
    accounts = (_t(spark, data_dir, "accounts").where(F.col("iban").isNotNull())
                .groupBy("iban").agg(F.count(F.lit(1)).alias("accounts")))
    return (cards.join(accounts, "iban")
            .select("iban", "cards", "accounts",
                    (F.col("cards") * F.col("accounts")).alias("pairs")))


JOIN_FANOUT_BY_KEY_SQL = """
WITH c AS (SELECT iban, count(*) AS cards FROM card_events WHERE iban IS NOT NULL GROUP BY iban),
a AS (SELECT iban, count(*) AS accounts FROM accounts WHERE iban IS NOT NULL GROUP BY iban)
SELECT c.iban, c.cards, a.accounts, c.cards * a.accounts AS pairs
FROM c JOIN a ON c.iban = a.iban
"""


# --------------------------------------------------------------------------- service
def stale_service_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """ibans whose service identifier disagrees with the latest account row."""
    return stale_identifiers(_t(spark, data_dir, "service_replies"),
                             _t(spark, data_dir, "accounts"))


STALE_SERVICE_IDENTIFIERS_SQL = f"""
WITH snap AS ({ACCOUNT_SNAPSHOT_SQL})
SELECT s.iban, s.identifier AS service_identifier, a.identifier AS account_identifier,
       s.delay_ms
FROM service_replies s JOIN snap a ON s.iban = a.iban
WHERE s.identifier IS DISTINCT FROM a.identifier
"""


# --------------------------------------------------------------------------- clusters
def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """ibans grouped into holders through shared identifiers (any version)."""
    return shared_value_clusters(_t(spark, data_dir, "accounts"))


# --------------------------------------------------------------------------- spend
def spend_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card count and amount per iban that has an account, with its current identifier."""
    snapshot = last_wins_snapshot(_t(spark, data_dir, "accounts"))
    totals = _card_totals(_t(spark, data_dir, "card_events"))
    return (snapshot.join(totals, "iban", "inner")
            .select("iban", "identifier", "cards", "total_amount"))


SPEND_PER_ACCOUNT_SQL = f"""
WITH snap AS ({ACCOUNT_SNAPSHOT_SQL})
SELECT s.iban, s.identifier, count(*) AS cards, CAST(sum(c.amount) AS BIGINT) AS total_amount
FROM card_events c JOIN snap s ON c.iban = s.iban
GROUP BY s.iban, s.identifier
"""


def top_accounts_by_spend(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` identifiers by total card amount over all ibans carrying them now."""
    snapshot = (last_wins_snapshot(_t(spark, data_dir, "accounts"))
                .where(F.col("identifier").isNotNull()))
    totals = _card_totals(_t(spark, data_dir, "card_events"))
    per_identifier = (snapshot.join(totals, "iban", "inner")
                      .groupBy("identifier")
                      .agg(F.count(F.lit(1)).alias("ibans"),
                           F.sum("cards").cast("long").alias("cards"),
                           F.sum("total_amount").cast("long").alias("total_amount")))
    best = per_identifier.orderBy(F.col("total_amount").desc_nulls_last(),
                                  F.col("identifier").asc()).limit(top)
    return _ranked(best, [F.col("total_amount").desc_nulls_last(), F.col("identifier").asc()],
                   ["identifier", "ibans", "cards", "total_amount"])


def _ranked(top_rows: DataFrame, order: list, columns: list[str]) -> DataFrame:
    """Number an already-limited top list (a handful of rows) 1..n in ``order``."""
    from pyspark.sql import Window
    w = Window.orderBy(*order)
    return top_rows.select(F.row_number().over(w).cast("long").alias("rank"), *columns)


TOP_ACCOUNTS_BY_SPEND_SQL = f"""
WITH snap AS ({ACCOUNT_SNAPSHOT_SQL}),
g AS (
  SELECT s.identifier, count(DISTINCT s.iban) AS ibans, count(*) AS cards,
         CAST(sum(c.amount) AS BIGINT) AS total_amount
  FROM card_events c JOIN snap s ON c.iban = s.iban
  WHERE s.identifier IS NOT NULL
  GROUP BY s.identifier)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, identifier) AS BIGINT)
         AS rank, identifier, ibans, cards, total_amount
FROM g ORDER BY rank LIMIT 10
"""


def enrich_join_skew_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` ibans by joined pairs, with their share of the whole join's
    output: the keys that need skew splitting or salting."""
    fanout = join_fanout_by_key(spark, data_dir)
    total = fanout.select(F.sum("pairs")).scalar()
    best = fanout.orderBy(F.col("pairs").desc(), F.col("iban").asc()).limit(top)
    ranked = _ranked(best, [F.col("pairs").desc(), F.col("iban").asc()],
                     ["iban", "cards", "accounts", "pairs"])
    return ranked.withColumn("pair_share", (F.col("pairs") / total).cast("double"))


ENRICH_JOIN_SKEW_REPORT_SQL = f"""
WITH f AS ({JOIN_FANOUT_BY_KEY_SQL})
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, iban) AS BIGINT) AS rank, iban, cards,
       accounts, pairs, pairs / (SELECT sum(pairs) FROM f)::DOUBLE AS pair_share
FROM f ORDER BY rank LIMIT 20
"""
