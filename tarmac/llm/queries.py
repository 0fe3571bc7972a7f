"""Ready-made corpus queries over a folder of tables.

Each takes ``(spark, tables_dir)``, applies one operator of this package to
the whole ``documents`` table and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tarmac.llm.byte_bpe import decode_documents, encode_documents
from tarmac.llm.byte_repeats import remove_repeats
from tarmac.llm.decontamination import find_benchmark_items
from tarmac.llm.fill_in_middle import fill_in_middle
from tarmac.llm.language_model import score_documents, train_language_model
from tarmac.llm.lexical_search import build_index, search
from tarmac.llm.license_scan import find_licenses
from tarmac.llm.near_duplicates import near_duplicate_components
from tarmac.llm.quality_model import score_quality, train_quality_model
from tarmac.llm.quality_rules import assess_quality
from tarmac.llm.secret_scan import find_secrets
from tarmac.llm.source_mix import plan_mix
from tarmac.llm.token_counts import count_tokens
from tarmac.sources.tables import read_table

CONTEXT_TOKENS = 2048
QUALITY_BAR = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, decode the identifiers again and return digests of
    both, to audit a tokenised corpus without storing it."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), with_starts=False)
    return decode_documents(encoded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds the context."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from running prose and the verdict on every text."""
    return assess_quality(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that states a licence, with the licences."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the credentials in every text, as ``kind:start:end`` lists."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ["assign", "access", "hex"]

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )


def _remainder(docs: DataFrame, of: int) -> Column:
    """A fixed split of documents by their identifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(-1))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text by a model learnt from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_quality_model(docs, labels.where(_remainder(labels, 5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (_remainder(scored, 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text by a language model of six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(_remainder(docs, 7) != 2))
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", (_remainder(scored, 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.totals["tokens"]).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every text loses when repeated passages of 100 bytes are removed."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("bigint"), lambda a, s: a + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.  Sources in
    order of name, the missing one last, weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1)
    mix = plan_mix(docs, docs.select("source").distinct().withColumn("weight", weight))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every text is cut for infilling, with digests of the result and of the
    document restored from it."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents"), with_text=False)
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
