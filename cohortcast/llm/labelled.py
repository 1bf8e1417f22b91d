"""Which labelled documents a model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: every third one by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def training_rows(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most `most` labelled documents (doc_id, label 0 or 1) that are not held out.

    They are the first in the order of a hash, so a rerun finds the same ones. Rows without an id or
    a label are left out; of several labels for one document the largest counts.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
