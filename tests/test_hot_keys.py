"""Joins with keys that hold many rows or make many pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators.enrich import route_lookup


@pytest.fixture
def hot_cards(spark):
    """Cards of which one iban holds half, in a session that splits partitions of some KB."""
    session = spark.newSession()
    for name, value in {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
                        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"}.items():
        session.conf.set(name, value)
    iban = F.when(F.col("id") % 2 == 0, "a").otherwise(F.col("id").cast("string"))
    return session.range(0, 40_000, 1, 8).select(F.col("id").alias("seq"), iban.alias("iban"), F.xxhash64("id").alias("amount"))


def accounts_of(cards):
    return cards.select("seq", "iban", F.col("iban").alias("identifier"))


def splits_hot_key(routed) -> bool:
    assert len(routed.collect()) == 40_000
    return "skew=true" in routed._jdf.queryExecution().executedPlan().toString()


def test_lookup_splits_the_cards_of_a_hot_iban(hot_cards):
    assert splits_hot_key(route_lookup(hot_cards, accounts_of(hot_cards)))
