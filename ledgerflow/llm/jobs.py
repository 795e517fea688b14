"""Reports and jobs over the training-data tables; each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    decontaminate,
    jaccard_join,
    license_scan,
    packing,
    personal_data,
    quality,
    repeated_passages,
    repeated_text,
    url_filter,
    vector_search,
)

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items found."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_hits(documents, table(spark, folder, "benchmark"), "found")
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of licence phrases, labels of all notices found, and a score."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = license_scan.scan_licences(documents, "found")
    starts, base = F.col("found.phrases.start"), F.col("found.phrases.label")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, F.col("found.spans.label")))).alias("labels"),
        F.greatest(F.col("found.score"), F.when(F.size(starts) > 0, 1.0).otherwise(0.0)).alias("score"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all tokenised documents with their places in windows of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the fixed kinds of personal data, their digest, and all spans."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, "found")
    fixed = personal_data.KINDS[:4]

    def listed(spans):
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    base = F.filter("found.spans", lambda s: s["kind"].isin(*fixed))

    def count(kind):
        return F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, fixed), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, deciding rule, and whether its URL is allowed."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability of poor quality and of toxic text, and whether to keep it."""
    documents = table(spark, folder, "documents")
    scorers = quality.train(documents, table(spark, folder, "labels"))
    scored = quality.score_documents(documents, scorers)
    return scored.select("doc_id", "poor", "toxic", quality.keeps(scored).alias("keep"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes held by earlier documents, and a digest of the bytes that remain."""
    found = repeated_text.find_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeated_text.remaining_bytes(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, and the smallest id among its near duplicates."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicates(documents).select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), "component_id")


def passages_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in passages that stand earlier in the corpus, and a digest of the others."""
    found = repeated_passages.find_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    found = found.select("doc_id", removed.alias("n_removed"), repeated_passages.remaining_words(F.col("text"), F.col("repeats")).alias("rest"))
    return found.select("doc_id", "rest.n_words", "n_removed", F.sha2("rest.kept", 256).alias("kept_sha256"))
