"""Secret scan and redaction against Python's regular expressions.
All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tarmac.llm import queries
from tarmac.llm.secret_scan import RULES, find_secrets, redact

rng = random.Random(11)
PARTS = ["token=", "api_key: ", "PassWord ='", "AKIA", "QRSTUVWXYZ123456", "0123456789abcdef", "ghp_" + "Zz9" * 12, "é🙂", "\n", " ", "short", "=secret:", "abcdefGHIJKL", "-----BEGIN PRIVATE KEY-----"]
TEXTS = [None, "", "plain", *("".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(120)), "x" * 3000 + "token=abcdefghijklmn" + "é" * 2500 + "AKIA" + "B" * 20]


def expected(text: str | None) -> list[tuple[int, int, int, str]]:
    rules = [(k, r, re.compile(r.pattern)) for k, r in enumerate(RULES)]
    return sorted((m.start(), k, m.end(), r.kind) for k, r, p in rules for m in p.finditer(text or "") if len(m[r.group]) >= r.least)


def hidden(text: str, secrets: list[tuple[int, int, int, str]]) -> str:
    out, at = [], 0
    for start, _, end, _ in secrets:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def test_spans_and_redaction_equal_python(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in find_secrets(rows).withColumn("clean", redact(F.coalesce("text", F.lit("")), F.col("secrets"))).collect():
        found = expected(row.text)
        assert [tuple(s) for s in row.secrets] == found
        assert row.clean == hidden(row.text or "", found)


def test_query_columns(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.document_secrets(spark, str(tmp_path)).collect():
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in expected(TEXTS[row.doc_id])]
        base = [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")]
        assert row.spans == ",".join(spans) and row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))


def test_time_follows_the_number_of_matches(spark):
    """A text of ten times as many checksums takes about ten times as long."""
    seconds = {}
    for n in (1_000, 16_000, 160_000):
        text = "".join(f"{k:032x} é\n" for k in range(n))
        rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
        began = time.perf_counter()
        row = find_secrets(rows).select(F.size("secrets").alias("n"), redact(F.col("text"), F.col("secrets")).alias("clean")).first()
        seconds[n] = time.perf_counter() - began
        assert row.n == n and row.clean == "[SECRET] é\n" * n
    assert seconds[160_000] < 25 * max(seconds[16_000], 1), seconds
