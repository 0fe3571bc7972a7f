"""Each operator against a plain computation on small, partly odd rows.

All texts, identifiers and credentials here are made up for the tests."""

from __future__ import annotations

import base64
import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_text
from tarmac.llm import byte_bpe, token_counts
from tarmac.llm.byte_repeats import remove_repeats
from tarmac.llm.decontamination import find_benchmark_items
from tarmac.llm.language_model import HashTable, pack, save_part, score_documents, train_language_model, unpack, upper
from tarmac.llm.license_rules import RULES
from tarmac.llm.license_scan import find_licenses
from tarmac.llm.near_duplicates import near_duplicate_components, parity_sketch
from tarmac.llm.quality_model import STATISTICS, fit_trees, score_quality, train_quality_model
from tarmac.llm.quality_rules import assess_quality
from tarmac.llm.secret_scan import find_secrets, redact, trigram_query

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


PASSAGE = prose(60)
LONG = prose(4000)
ODD = ["", None, " \t\n", "é" * 70, "日本語 text 🙂", "<|endoftext|> plain", "a" * 400, "One", LONG, LONG]
TEXTS = [*ODD, *(prose(rng.randrange(3, 80)) for _ in range(60)), *(prose(20) + " " + PASSAGE + " " + prose(15) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "clash", t) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, score string, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_encoding_equals_the_rank_files_library_and_decodes(docs, empty):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(byte_bpe.default_rank_file()).splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        starts = np.frombuffer(row.token_starts, "<u4").tolist()
        assert len(starts) == row.n_tokens and starts == sorted(starts)
    assert byte_bpe.encode_documents(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    library = Tokenizer.from_file(token_counts.default_vocabulary_file())
    for row in token_counts.count_tokens(docs).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(empty).count() == 0


def test_quality_rules_count_repeats_and_reject_junk(spark, empty):
    good = "It was the best of times in the city and the people of the town went to the market for bread, fish and wine. " \
           "The rain that fell on the roofs was warm, and it ran in the streets to the river that is west of the old mill. " \
           "A man and a boy stood on the bridge, and they looked at the water for a long time before the bells rang."
    rows = [(0, good), (1, good.upper().replace(" ", "!! ")), (2, "one two three four five " * 30), (3, None), (4, "a b\na b\n\n \nc")]
    got = {r.doc_id: r for r in assess_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[i].kept for i in range(5)] == [True, False, False, False, False]
    assert got[2].n_repeat_words == 150 and got[2].base_failed and got[4].n_dup_lines == 1
    assert assess_quality(empty).count() == 0


def without_repeats(texts):
    """What is left of each text, found by looking at every string of 100 bytes."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                covered[s : s + 100] = b"\1" * 100
            seen.add(raw[s : s + 100])
        expected[i] = bytes(b for b, c in zip(raw, covered) if not c)
    return expected


def test_repeated_strings_are_removed_where_they_come_later(docs, empty):
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == without_repeats(TEXTS)
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("line", [40, 90, 130])
def test_repeats_around_a_line_that_most_texts_share(spark, line):
    """The line stands between words of its own in each text; some texts come again in part."""
    rng = np.random.default_rng(line)
    word = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    shared = word(line)
    texts = [f"{word(rng.integers(0, 90))}{shared}{word(rng.integers(0, 90))}" for _ in range(150)]
    texts += [word(20) + texts[i][rng.integers(0, 30) :] for i in range(0, 150, 4)] + texts[:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = without_repeats(texts)
    for parts in (1, 5):
        assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs.repartition(parts)).collect()} == expected


def test_trees_learn_and_score_every_row(spark, docs, empty):
    x = np.random.default_rng(1).normal(size=(2000, len(STATISTICS)))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((fit_trees(x[:1500], y[:1500]).score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 70)] + [(11, 0), (None, 1), (12, None)], "doc_id bigint, quality int")
    model = train_quality_model(docs, labels)
    scores = [r.score for r in score_quality(docs, model).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    assert score_quality(empty, train_quality_model(empty, labels)).count() == 0


def test_benchmark_items_are_found_inside_documents(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, prose(40)), (3, "too short"), (4, None), (None, PASSAGE)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()}
    assert found == {(i, 1) for i, t in enumerate(TEXTS) if PASSAGE in (t or "")}
    assert find_benchmark_items(empty, items).count() == 0


def test_licences_by_sentence_order(spark, empty):
    apache = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in\ncompliance with the License. You may obtain a copy of the License at"
    rows = [(0, "Text.\nReleased under the MIT License.\nMore"), (1, apache), (2, "You may obtain a copy of the License at"), (3, None), (4, "a license to cook")]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"]}
    assert find_licenses(empty).count() == 0


def test_contaminated_rows_are_dropped_by_their_own_text(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = prose(30)
    rows = [(None, f"{clean} {PASSAGE}"), (None, clean), (1, PASSAGE), (1, clean), (2, None)]
    left = drop_benchmark_text(spark, spark.createDataFrame(rows, "doc_id int, text string"), scratch).collect()
    assert Counter(map(tuple, left)) == Counter([(None, clean), (1, clean), (2, None)])


def licences(spark, texts: list[str]) -> dict[int, list[str]]:
    return {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}


def test_every_licence_wording_is_found_in_wrapped_files(spark):
    texts = []
    for _, text in RULES:
        lines = textwrap.wrap(text, 77)
        texts.append("Copyright (c) 2020 Made Up\n" + "\n".join(lines) + "\n\nMore")
        texts.append("/*\n * A title\n *\n * " + "\n * ".join(lines) + "\n */\nint x;")
    got = licences(spark, texts)
    assert [got.get(i) for i in range(len(texts))] == [[name] for name, _ in RULES for _ in range(2)]


def test_gpl_notice_in_its_own_words(spark):
    notice = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
    assert licences(spark, [notice]) == {0: ["GPL-3.0-or-later"]}


def test_licence_families_spdx_lines_and_reserved_rights(spark):
    bsd = next(text for name, text in RULES if name == "BSD-3-Clause").replace("the copyright holder nor", "Made Up Inc. nor")
    cases = [
        ("// SPDX-License-Identifier: (GPL-2.0+ OR MIT) */\nint x;", ["GPL-2.0-or-later", "MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note", ["GPL-2.0-only WITH Linux-syscall-note"]),
        ("Copyright (c) 2020, Made Up Inc, All rights reserved.\nText", ["All-Rights-Reserved"]),
        ("Copyright 2020 Made Up Inc. All rights reserved.\n" + "\n".join(textwrap.wrap(bsd, 70)), ["BSD-3-Clause"]),
        ("A title\nThis software is released under the terms of the GNU Affero General Public License v3.0 or later\nText", ["AGPL-3.0-or-later"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n", ["LGPL-2.1"]),
        ("Not all rights reserved by law are licensed.", None),
    ]
    got = licences(spark, [text for text, _ in cases])
    assert [got.get(i) for i in range(len(cases))] == [names for _, names in cases]


def test_language_model_sums_to_one_and_beats_single_words(spark, docs, empty):
    model = train_language_model(docs)
    counts = Counter(w for t in TEXTS for w in [*WORD.findall((t or "").lower()), None])
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_documents(docs, model).collect()}
    text = WORD.findall(TEXTS[20])
    base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*text, None])
    assert rows[20].base_score == pytest.approx(base) and rows[20].n_known == rows[20].n_tokens == len(text) + 1
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    # One-word texts and the empty text: the first word's probabilities leave room for unseen words only.
    words = sorted(w for w in counts if w)
    singles = score_documents(spark.createDataFrame([(0, ""), *((i + 1, f"{w} zzzz") for i, w in enumerate(words))], "doc_id int, text string"), model)
    assert singles.count() == len(words) + 1
    assert score_documents(empty, model).count() == 0


def kneser_ney(texts: list[str]):
    """log10 of a text's probability by a plain modified Kneser-Ney model of order three."""
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        run = ["<s>", *text.split(), "</s>"]
        counts[2].update(zip(run, run[1:], run[2:]))
        counts[1].update([(run[0], run[1])])
    counts[1].update(t[1:] for t in counts[2])
    counts[0].update(t[1:] for t in counts[1])
    size = len(counts[0])

    def p(gram: tuple) -> float:
        if not gram:
            return 1 / (size + 1)
        table = counts[len(gram) - 1]
        n = [max(sum(c == k for c in table.values()), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), 0.95 * k) for k in (1, 2, 3))]
        after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        return (table[gram] - off[min(table[gram], 3)] + sum(off[min(c, 3)] for c in after) * p(gram[1:])) / sum(after)

    def score(text: str) -> float:
        run = ["<s>", *text.split(), "</s>"]
        return sum(math.log10(p(tuple(run[max(i - 2, 0) : i + 1]))) for i in range(1, len(run)))

    return score, p, [w for w, in counts[0]]


def test_language_model_learns_runs_of_rare_words(spark):
    texts = [" ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(0, 9))) for _ in range(60)] + ["rare pair here", "a rare pair"]
    score, p, words = kneser_ney(texts)
    assert sum(p(("a", "rare", w)) for w in [*words, "unseen"]) == pytest.approx(1)
    asked = [*texts[:20], "rare pair", "pair rare", "a rare pair here", "unseen a b", ""]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    got = {r.doc_id: r.score for r in score_documents(frame(asked), train_language_model(frame(texts))).collect()}
    assert got == {i: pytest.approx(score(t)) for i, t in enumerate(asked)}


def test_packed_numbers_come_back():
    for most in (2, 300, 2**40, 2**64 - 1):
        rows = sorted({tuple(rng.randrange(most) for _ in range(3)) for _ in range(200)})
        columns = np.array(rows, dtype=np.uint64).T.copy()
        assert (unpack(pack(columns), 3, len(rows)) == columns).all()


def test_hash_table_finds_its_numbers_only(tmp_path):
    known = {rng.getrandbits(64): (rng.randrange(5), rng.randrange(10**12)) for _ in range(5000)}
    hashes, numbers = np.array(list(known), dtype=np.uint64), np.array(list(known.values())).T
    parts = upper(hashes, 2)
    files = {k: save_part(str(tmp_path), hashes[parts == k], numbers[:, parts == k]) for k in range(3)}  # the last part has no file
    asked = [*list(known)[:900], *list(known)[:50], *(rng.getrandbits(64) for _ in range(900))]
    wanted = [known.get(h, (0, 0)) if h >> 62 < 3 else (0, 0) for h in asked]
    table = HashTable(files, 2, 2)
    assert table.find(np.array(asked, dtype=np.uint64)).T.tolist() == [list(w) for w in wanted]
    assert table.find(np.zeros(0, dtype=np.uint64)).shape == (2, 0)


def test_near_duplicates_equal_all_pairs(spark, empty):
    base = prose(120).split()
    texts = [*ODD]
    for _ in range(60):  # copies of one text, some too far from each other to be linked directly
        copy = list(base)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(999))
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_components(frame).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    assert near_duplicate_components(empty).count() == 0


def test_sketches_never_differ_by_more_than_the_sets():
    numbers = np.random.default_rng(3).integers(0, 2**64, 3000, dtype=np.uint64)
    for size, changed in ((0, 1), (5, 1), (150, 20), (3000, 700)):
        a, b = numbers[:size], numbers[changed:size]
        differ = int(np.bitwise_count((parity_sketch(a) ^ parity_sketch(b)).view(np.uint64)).sum())
        assert differ <= len(np.setxor1d(a, b)) and (differ > 0) == (size > 0)


def test_secrets_are_placed_and_hidden(spark, empty):
    text = 'é password = "abcDEF123456+/" and AKIA' + "Q" * 16 + " then 0123456789abcdef0 token=short secret: token=abcdefghijkl"
    rows = [(0, text), (1, None), (None, "deadbeefdeadbeef"), (2, "nothing")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", "secrets", redact(F.col("text"), F.col("secrets")).alias("clean"))
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[0].secrets] == [
        ("assign", 'password = "abcDEF123456+/'), ("access", "AKIA" + "Q" * 16), ("hex", "0123456789abcdef0"), ("assign", "secret: token=abcdefghijkl"),
    ]
    assert got[0].clean == 'é [SECRET]" and [SECRET] then [SECRET] token=short [SECRET]'
    assert got[None].clean == "[SECRET]" and got[1].secrets == [] and got[2].clean == "nothing"
    assert find_secrets(empty).count() == 0
    assert trigram_query("[0-9a-f]{16,}") == [] and trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
