"""From raw documents to token shards: the steps of a training corpus in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
writes it to the cluster's shared folder and reads it again for the next stage, so
a stopped run repeats one stage at most and a stage never recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm.byte_bpe import encode_documents
from tarmac.llm.decontamination import find_benchmark_items
from tarmac.llm.near_duplicates import near_duplicate_components
from tarmac.llm.quality_model import keep_quality, train_quality_model
from tarmac.llm.queries import QUALITY_BAR
from tarmac.llm.secret_scan import find_secrets, redact
from tarmac.llm.stored import small_side, stored
from tarmac.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learnt from ``labels``, rejects."""
    return keep_quality(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")), QUALITY_BAR)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest identifier of each near-duplicate group, and of
    the rows of one identifier the one with the first text.  Rows without an identifier stay."""
    groups = stored(near_duplicate_components(docs), "groups")
    dropped = small_side(stored(groups.where("not kept").select("doc_id").distinct(), "copies"))
    repeated = small_side(stored(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(dropped, "doc_id", "left_anti")
    first = rows.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by("row", F.struct("row.text", F.xxhash64("row"))).alias("row"))
    return rows.join(repeated, "doc_id", "left_anti").union(first).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``.  Each row is judged by
    its own text, also where identifiers are missing or repeated."""
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    contaminated = small_side(stored(found.select("doc_id").distinct(), "contaminated"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc_id"))
    return rows.join(contaminated, "doc_id", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    found = find_secrets(docs)
    changed = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    return changed.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token identifiers of every document and where each token begins."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret removal", hide_secrets),
    ("byte-level BPE encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
