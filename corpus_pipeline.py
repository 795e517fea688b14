"""Turn raw documents into packed training windows.

Each stage takes (spark, documents, folder of tables) and works on all that the stage before kept:
quality filter, near-duplicate removal, benchmark decontamination, masking of personal data, packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, jaccard_join, packing, personal_data, quality
from ledgerflow.llm.arrow_columns import unused_name
from ledgerflow.llm.jobs import table
from ledgerflow.llm.scratch import Scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither of poor quality nor toxic."""
    scored = quality.score_documents(docs, quality.train(docs, table(spark, sf_dir, "labels")))
    return scored.where(quality.keeps(scored)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, or any if none has an id.

    Rows with the same id, or without one, are compared like all others.  Texts without words are no
    duplicates of each other and stay.
    """
    # Ids can be missing or repeated, so every row gets a number of its own; only numbers and texts are compared.
    number = unused_name(docs, "row_number")
    numbered = Scratch(spark, "numbered").save(docs.withColumn(number, F.monotonically_increasing_id()))
    grouped = jaccard_join.near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"))
    groups = grouped.select(F.col("doc_id").alias(number), F.col("component_id").alias("group"))
    ids = numbered.select(number, F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col(number).alias("row")))
    kept = groups.join(ids, number).groupBy("group").agg(first.alias("first")).select(F.col("first.row").alias(number))
    return numbered.join(kept, number, "left_semi").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.remove_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their places in training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality filter", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is written before the next one."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
