"""Source mixing, lexical search and fill-in-the-middle texts against plain
computations on small, partly odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm import fill_in_middle as infill
from tarmac.llm import lexical_search as lexical
from tarmac.llm import queries
from tarmac.llm.source_mix import emit_mix, plan_mix, source_targets

rng = random.Random(8)
# Common and rare words, so that searches have terms to skip.
WORDS = [*(["the", "of", "and", "a"] * 40), *("".join(rng.choice("abcdé9") for _ in range(4)) for _ in range(200))]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " \t\n ", "THE The the", "déjà-vu 日本語 🙂🙂", "a<P>b", "<S>", "x<", "P>x <", "word", "9" * 300, prose(3000)]
TEXTS = [*ODD, *(prose(rng.randrange(1, 60)) for _ in range(150)), *[prose(12)] * 8]
SOURCES = ["web", "web", "web", "books", "Éa", None, "code"]
SCHEMA = "doc_id bigint, source string, size string, rank string, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Further columns bear names that the operators use themselves."""
    rows = [(i, SOURCES[i % len(SOURCES)], "clash", None, text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def size_of(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


WEIGHTS = [("web", 1.0), ("books", 8.0), ("Éa", 2.0), (None, 2.0)]


def expected_targets() -> dict[str | None, float]:
    """Shares by weight; what a source can't take at three times its size goes to the others."""
    sizes = Counter()
    for i, text in enumerate(TEXTS):
        sizes[SOURCES[i % len(SOURCES)]] += size_of(text)
    weights, full = dict(WEIGHTS), {}
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        level = (sum(sizes.values()) - sum(full.values())) / open_weight
        above = {s: 3.0 * sizes[s] for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not above:
            return {s: full.get(s, level * weights.get(s, 0)) for s in sizes}
        full |= above


def test_mix_follows_targets_and_emits_the_planned_copies(spark, docs):
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    plan = plan_mix(docs, weights, seed=3).collect()
    expected, taken = expected_targets(), defaultdict(int)
    assert len(plan) == len(TEXTS) and expected["code"] == 0
    for row in plan:
        rate = row.target / row.source_size
        assert row["size"] == size_of(TEXTS[row.doc_id]) and row.target == pytest.approx(expected[row.source])
        assert row.copies in (math.floor(rate), math.ceil(rate)) and row.copies <= 3
        taken[row.doc_id] = row.copies
    sizes = docs.groupBy("source").agg(F.sum(F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))).alias("source_size"))
    mixed = emit_mix(docs, source_targets(sizes, weights), seed=3)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in taken.items() if n})
    assert sorted(map(repr, plan_mix(docs, weights, seed=3).collect())) == sorted(map(repr, plan))


def test_mix_comes_near_its_targets_with_many_documents(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise("rest").alias("source"), F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 7).cast("int")), " ").alias("text"))
    plan = plan_mix(rows, spark.createDataFrame([("hot", 3.0), ("rest", 2.0)], "source string, weight double"))
    for row in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.02)


def test_mix_of_nothing(spark, docs, empty):
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    assert plan_mix(empty, weights).count() == 0
    assert {r.copies for r in plan_mix(docs.where("doc_id < 3"), weights).collect()} == {0}


def terms_of(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(texts: dict[int, str | None], query: str | None, top: int) -> list[tuple[int, int]]:
    counts = {i: Counter(terms_of(t)) for i, t in texts.items() if terms_of(t)}
    n_docs, n_terms, scores = len(counts), sum(c.total() for c in counts.values()), Counter()
    for term in set(terms_of(query)):
        held = {i: c[term] for i, c in counts.items() if c[term]}
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(held) + 1)))
        for i, times in held.items():
            length = 50 + 50 * counts[i].total() * n_docs // n_terms
            scores[i] += weight * (10**9 * times // (1000 * times + 20 * length))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:top]


QUERIES = [(1, prose(30)), (2, "The OF and a"), (3, None), (4, ""), (5, "unheard-of"), (6, TEXTS[20]), (7, "日本語 DÉJÀ word"), (None, prose(5)), (9, prose(400))]


@pytest.mark.parametrize("shard_bytes,top", [(16_000_000, 5), (400, 7), (3000, 500)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, shard_bytes, top):
    monkeypatch.setattr(lexical, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical, "FIRST_SHARDS", 3)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 60)
    asked = spark.createDataFrame([(*q, "clash") for q in QUERIES], "item_id bigint, text string, score string")
    found = defaultdict(list)
    for row in lexical.search(lexical.build_index(docs), asked, top).orderBy("item_id", "rank").collect():
        found[row.item_id].append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    for query, text in QUERIES:
        assert found[query] == ranked(dict(enumerate(TEXTS)), text, top)


def test_search_without_documents_or_queries(spark, docs, empty):
    asked = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    assert lexical.search(lexical.build_index(empty), asked).count() == 0
    assert lexical.search(lexical.build_index(docs), asked.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_tighter_than_single_maxima():
    import numpy as np

    draw = np.random.default_rng(4)
    added = draw.integers(1, 90, (9, 60)) * (draw.random((9, 60)) < 0.4)
    terms = [f"t{k}" for k in range(9)]
    joint = np.array([[np.where((a > 0) & (b > 0), a + b, 0).max() for b in added] for a in added])
    highest = dict(zip(terms, added.max(axis=1).tolist()))
    bounds = lexical._Bounds(highest, terms[:7], joint[:7, :7]).of(terms)
    assert all(bounds[k] >= added[:k].sum(axis=0).max() for k in range(1, 10))
    assert bounds[-1] < sum(highest.values())


def expected_infill(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_texts_and_their_restoration(docs, empty):
    rows = infill.fill_in_middle(docs).collect()
    assert len(rows) == len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == expected_infill(row.doc_id, text)
        assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert b"".join(p.read() for p in infill.restore(row.output.encode(), row.form)) == text.encode()
    assert infill.fill_in_middle(empty).count() == 0


def test_units_of_texts_longer_than_a_block(spark):
    text = "ab, é" * 50_000
    row = infill.fill_in_middle(spark.createDataFrame([(5, text), (None, text)], "doc_id int, text string")).where("doc_id = 5").first()
    assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == expected_infill(5, text)


def test_queries_over_a_folder_of_tables(spark, docs, tmp_path):
    docs.select("doc_id", "source", "text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(QUERIES, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = queries.source_mix(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert mix.where("taken > 3 * size").count() == 0 and mix.count() == len(TEXTS)
    total = sum(map(size_of, TEXTS))
    by_source = mix.select("source_size", "target").distinct().agg(F.sum("target")).first()[0]
    assert by_source == pytest.approx(total)
    assert queries.fill_in_middle_texts(spark, str(tmp_path)).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    found = queries.benchmark_search(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.agg(F.max("rank")).first()[0] == 50
