"""The corpus pipeline as a whole.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

rng = random.Random(3)
WORDS = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 8))) for _ in range(400)]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, contaminated string"


def prose(n: int) -> str:
    return ". ".join(" ".join(rng.choice(WORDS) for _ in range(8)) for _ in range(n // 8)) + "."


ITEM, COPY = prose(40), prose(80)
GOOD = [prose(80) for _ in range(60)]
JUNK = ["$$ ## ** || " * rng.randrange(5, 40) for _ in range(60)]
SPECIAL = {200: COPY, 201: COPY + " more", 202: prose(40) + " " + ITEM + " " + prose(40), 203: prose(80) + " password = abcdefGHIJKL123"}


@pytest.fixture()
def folder(spark, tmp_path):
    texts = {**dict(enumerate(GOOD)), **{100 + i: t for i, t in enumerate(JUNK)}, **SPECIAL}
    rows = [(i, t, "en", "web", len(t), "clash") for i, t in texts.items()]
    # Repeated rows, one identifier with two texts, and rows that hold nothing.
    rows += [rows[0], rows[0], (5, prose(80), None, None, None, None), (None, None, None, None, None, None), (None, prose(80), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in [*range(60), *range(100, 160)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        seen.append(docs)
    ids = [[r[0] for r in d.select("doc_id").collect()] for d in seen]
    assert not set(range(100, 160)) & set(ids[0]) and set(range(60)) | set(SPECIAL) <= set(ids[0])
    assert 201 in ids[0] and 201 not in ids[1] and 200 in ids[1]
    assert ids[1].count(0) == ids[1].count(5) == 1
    assert set(ids[1]) - set(ids[2]) == {202}
    assert sorted(map(str, ids[2])) == sorted(map(str, ids[3])) == sorted(map(str, ids[4]))
    secret = seen[3].where("doc_id = 203").first()
    assert secret.text.endswith(" [SECRET]") and secret.n_chars == len(secret.text)
    assert seen[4].where("doc_id = 203").first().n_tokens > 80


def test_run_on_empty_and_whole_tables(spark, folder, tmp_path_factory):
    assert corpus_pipeline.run(spark, folder).where(F.col("n_tokens") > 0).count() > 60
    empty = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
