"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns what the next one reads; `run` writes every result
as Parquet to the shared folder and reads it again. All stages but the last return the columns of the
documents. Nothing but the named decision changes: a stage drops or edits only what its operator finds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import decontamination, packing, private_data, quality_model, similar_sets
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.versioned import new_work_dir, shared_dir


def _row() -> Column:
    """What decisions are taken on: a text under its id, as ids may repeat or be NULL."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("row"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row is not among the dropped ones."""
    dropped = broadcast_if_small(dropped.select(F.col("row").alias("dropped_row")).distinct().checkpoint())
    return docs.join(dropped, _row().eqNullSafe(dropped["dropped_row"]), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    shared_dir(spark)
    scores = quality_model.score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scores.where("predicted = 0").select(F.struct("doc_id", "text_key").alias("row")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one copy of repeated rows.

    Groups go by id: texts that share one stay or go together, and those with a NULL id stay. Texts
    without a word belong to no group.
    """
    shared_dir(spark)
    groups = similar_sets.similar_documents(docs, n=5, percent=80).checkpoint()
    kept = docs.join(broadcast_if_small(groups.where("component_id != doc_id").select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(docs.columns)
    copies = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("repeated_id")).checkpoint()
    if copies.isEmpty():
        return kept
    copies = broadcast_if_small(copies)
    same = kept["doc_id"].eqNullSafe(copies["repeated_id"])
    return kept.join(copies, same, "left_anti").unionByName(kept.join(copies, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    shared_dir(spark)
    return _without(docs, decontamination.benchmark_matches(_texts(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), id_column="row"))


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data, and terms that reveal it, by labels; n_chars follows the new text."""
    shared_dir(spark)
    clean = private_data.sanitised(private_data.mark_private_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("private data", without_private_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
