"""The operators applied to a folder of corpus tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import decontamination, packing, private_data, quality_model, quality_rules, ranked_search, repeated_text, sharding, similar_sets, spelling_variants, token_automaton, token_files, toxicity
from cohortcast.sources.versioned import new_work_dir, shared_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _count_of_ids(ids: str) -> F.Column:
    return (F.octet_length(ids) / 4).cast("long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, folder), _tokenizer())
    return pieces.select("doc_id", "start", _count_of_ids("ids").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files in the shared folder and describes what is read back."""
    out, docs = new_work_dir(spark, "tokens"), _documents(spark, folder)
    token_files.write_token_files(docs, out, _tokenizer())
    return token_files.read_token_files(spark, out, docs.schema["doc_id"].dataType.simpleString()).select("doc_id", "start", _count_of_ids("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_documents(spark, folder), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    shared_dir(spark)
    kept = quality_rules.apply_quality_rules(_documents(spark, folder), _labels(spark, folder))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the passages that cause it."""
    shared_dir(spark)
    docs = _documents(spark, folder)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _labels(spark, folder)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    shared_dir(spark)
    return quality_model.score_quality(_documents(spark, folder), _labels(spark, folder))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document, and terms that reveal it."""
    shared_dir(spark)
    marked = private_data.mark_private_data(_documents(spark, folder).select("doc_id", "text"))
    kinds = list(private_data.PATTERNS)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return marked.select("doc_id", *(count(k) for k in kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    shared_dir(spark)
    return similar_sets.similar_documents(_documents(spark, folder), n=3, percent=90)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    shared_dir(spark)
    left = repeated_text.remove_repeats(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, exactly or with small edits."""
    return decontamination.benchmark_matches(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's tokens and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = token_automaton.decode_ids(token_automaton.encode_texts(_documents(spark, folder), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def spelling_variants_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with the word that it is a variant of."""
    shared_dir(spark)
    return spelling_variants.spelling_groups(_documents(spark, folder))
