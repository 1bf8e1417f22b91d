"""What the stages of the corpus pipeline keep, on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import made_up_texts

SCHEMA = "doc_id long, text string, n_chars long, row string, dropped_row string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "x", "y") for i, t in rows], SCHEMA)


def _kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


def test_one_document_of_each_group_and_one_copy_of_each_row_stay(spark, scratch):
    first, second, third = (t for _, t in made_up_texts()[-3:])
    rows = [(1, first), (1, first), (1, second), (2, second), (3, first + " end"), (None, third), (None, third), (4, third), (5, None), (6, ""), (6, "")]
    kept = corpus_pipeline.one_of_each_group(spark, _documents(spark, rows), scratch)
    # A document without an id stands for no group and stays beside it.
    assert _kept(kept) == sorted([(1, first), (1, second), (None, third), (4, third), (5, None), (6, "")], key=repr)
    assert kept.columns == _documents(spark, rows).columns


def test_leaks_are_judged_by_row(spark, scratch):
    leaked, clean = (t for _, t in made_up_texts()[-2:])
    spark.createDataFrame([(1, leaked[:90])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, leaked), (1, clean), (None, leaked), (None, clean), (2, None)]
    kept = corpus_pipeline.without_benchmark_items(spark, _documents(spark, rows), scratch)
    assert _kept(kept) == sorted([(1, clean), (None, clean), (2, None)], key=repr)


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages(spark, scratch, empty):
    rows = [] if empty else made_up_texts() + [(None, "Write to ann@example.org"), (7, "again " * 40)]
    docs = _documents(spark, rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(rows))], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    per_sequence = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n")).collect()
    assert all(0 < r["n"] <= 1024 for r in per_sequence)
    assert (pieces.count() == 0) == empty
