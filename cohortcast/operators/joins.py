"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.sources.versioned import shared_dir

# Largest side, in rows, that is ever broadcast on the strength of a count.
# A full month of segments is a few hundred rows; this leaves room for
# many months of dirty attribute values and stays near 25 MB.
BROADCAST_ROW_LIMIT = 250_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hints a broadcast only after counting at most ``limit + 1`` rows of
    ``df``. Above the limit the join falls back to a shuffle join, where
    adaptive execution splits skewed keys."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the session's shared checkpoint folder and
    cuts its lineage, so it can be counted, broadcast or read twice without
    being recomputed, and survives the loss of an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
