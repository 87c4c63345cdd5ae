"""Collocations against SQL that counts every phrase by itself, on texts made up for the tests."""

from __future__ import annotations

import random

import duckdb
import pytest

from ledgerlink.llm.phrases import collocations, count_phrases
from ledgerlink.llm.queries import COLLOCATIONS_SQL

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Few words, so that many phrases are frequent; null and odd texts; columns that clash."""
    rng = random.Random(3)
    common = ["New York", "new york city", "of the", "Été", "a", "b", "c", "x-y", " ", "İ"]
    texts = [None, "", " \t ", "...", "one", "a b c a b c a b c " * 300]
    for _ in range(600):
        said = rng.choices(common, weights=[9, 5, 8, 3, 3, 3, 2, 2, 1, 1], k=rng.randint(1, 30))
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]) for w in said))
    return [(i, t, rng.choice(["en", "de", None]), i, "kept") for i, t in enumerate(texts * 2)]


def expected(rows) -> set:
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[1:3] for r in rows])
    return set(con.execute(COLLOCATIONS_SQL).fetchall())


@pytest.mark.parametrize("bits", [26, 6])
def test_collocations_equal_the_count_of_every_phrase(spark, rows, bits):
    """Also when the bitmap of frequent pairs is so small that it lets everything pass."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = expected(rows)
    assert len(wanted) > 100
    assert {tuple(r) for r in collocations(docs, bits=bits).collect()} == wanted


def test_best_phrases_of_a_group_and_longer_windows(spark):
    docs = spark.createDataFrame([("p q r s t",)] * 40 + [("p q z",)] * 35 + [("z z",)] * 5, "text string").selectExpr(
        "text", "'g' as kind")
    found = {(r["words"], r["phrase"]): r["n"] for r in count_phrases(docs, group="kind", longest=5).collect()}
    assert found[0, ""] == 40 * 5 + 35 * 3 + 5 * 2
    assert found[5, "p q r s t"] == 40 and found[2, "p q"] == 75 and found[1, "z"] == 45
    assert (2, "z z") not in found
    best = collocations(docs, group="kind", longest=5, best=2).collect()
    assert [(r["rank"], r["phrase"], r["score"]) for r in sorted(best)] == [
        (1, "p q", 1_000_000), (2, "p q r s t", 2_000_000 * 40 // 115)]


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations(docs.limit(0)).count() == collocations(docs.where("text is null")).count() == 0
