"""The corpus pipeline and its stages, on small tables that are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, secrets string, _id string, _times string, decoded string")
EXTRA = ("score", "secrets", "id", "times", "decoded")
# A credential made up for this test.
SECRET = "password=b7db7aa4a5fcc78305"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Documents 0-99 are prose, every fourth one toxic; then copies and odd rows."""
    rng = random.Random(4)
    texts = {i: prose(rng, 60) + (" you Blockhead!" if i % 4 == 0 else "") for i in range(400)}
    texts[401] = texts[1] + " end"
    texts[402] = texts[2]
    texts |= {403: None, 404: "", 405: "one", 406: prose(rng, 30_000), 407: f"{prose(rng, 40)} {SECRET} {prose(rng, 40)}"}
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 9 == 0 else f"s{i % 2}", len(t or ""), *EXTRA)
            for i, t in texts.items()]
    rows += [rows[3], (None, prose(rng, 20), None, None, None, *EXTRA)]
    path = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, None if i == 5 else 1, int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (9, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame) -> list:
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=str)


def test_stages_keep_the_columns_and_their_values(spark, folder, docs):
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r[-5:]) for r in kept.collect()} == {EXTRA}


def test_toxic_documents_go_and_clean_ones_stay(spark, folder, docs):
    kept = ids(pipeline.drop_toxic(spark, docs, folder))
    assert kept == sorted((i for i in ids(docs) if i is None or i >= 400 or i % 4), key=str)


def test_one_document_of_each_group_stays(spark, folder, docs):
    assert ids(pipeline.drop_near_duplicates(spark, docs, folder)) == sorted(
        set(ids(docs)) - {None, 401, 402}, key=str)


def test_secrets_are_hidden_and_all_rows_stay(spark, folder, docs):
    hidden = pipeline.hide_secrets(spark, docs, folder)
    assert ids(hidden) == ids(docs)
    before, after = ({r["doc_id"]: r["text"] for r in f.collect()} for f in (docs, hidden))
    assert {i for i in before if before[i] != after[i]} == {407}
    assert after[407] == before[407].replace(SECRET, "[secret]")


def test_mix_repeats_documents_three_times_at_most(spark, folder, docs):
    mixed = ids(pipeline.mix_by_source(spark, docs, folder))
    assert not {None, 403, 404} & set(mixed)
    assert max(mixed.count(i) for i in set(mixed) if i != 3) <= 3


def test_the_whole_pipeline(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert rows and all(len(r["token_ids"]) >= len(r["text"].split()) for r in rows)
    assert not {r["doc_id"] for r in rows} & {0, 4, 401, 402, 403, 404, None}


def test_empty_documents(spark, folder):
    path = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    assert pipeline.run(spark, path).count() == 0
