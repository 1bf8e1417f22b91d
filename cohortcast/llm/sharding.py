"""A uniform random shuffle of a table into shards of exact size.

How many rows each input partition sends to each block of each shard is drawn from the
multivariate hypergeometric distribution, as a uniform permutation of all rows would have it. Each
partition deals its own rows at random by these counts, rows are exchanged once, and each block
permutes what it receives. No task needs more than its own row of that matrix: it follows the
draws down a binary tree over the partitions, with the same random numbers as every other task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def hypergeometric(good: int, bad: int, drawn: int, random: np.random.Generator) -> int:
    """How many of `drawn` items, taken from good and bad ones without replacement, are good.

    Exact for any population: the probabilities around the mode are built from their ratios.
    """
    least, most = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if least == most:
        return least
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), least), most)
    spread = 12 * int(np.sqrt(drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1))) + 2)
    low, high = max(least, mode - spread), min(most, mode + spread)
    k = np.arange(low, high, dtype=np.float64)
    logs = np.concatenate([[0.0], np.cumsum(np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1)))])
    odds = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(odds, random.random() * odds[-1], side="right"))


def rows_for_blocks(partition_sizes: np.ndarray, block_sizes: np.ndarray, partition: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Of one partition: rows for each block, and rows that earlier partitions send there."""
    ends = np.concatenate([[0], np.cumsum(partition_sizes)])
    low, high, open_rows, before = 0, len(partition_sizes), block_sizes.copy(), np.zeros_like(block_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        left, drawn, rest = np.zeros_like(open_rows), int(ends[middle] - ends[low]), int(open_rows.sum())
        for j, size in enumerate(open_rows.tolist()):
            rest -= size
            left[j] = hypergeometric(size, rest, drawn, random)
            drawn -= int(left[j])
        if partition < middle:
            open_rows, high = left, middle
        else:
            open_rows, before, low = open_rows - left, before + left, middle
    return open_rows, before


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes that add up to total, at most one apart."""
    return np.diff(np.arange(parts + 1, dtype=object) * total // parts).astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, blocks_per_shard: int | None = None) -> DataFrame:
    """All rows with their shard (from 0) and slot in it (without gaps from 0).

    Every assignment of rows to slots is equally likely, and the numbers of rows in two shards
    differ by one at most. Values play no part, so NULLs and repeated rows need no rule. Columns named
    shard or slot are replaced; an empty table gives an empty one. `rows` must give the same
    partitions whenever it is evaluated, as a table read from files does; otherwise the job fails and
    `rows` should be written first. Blocks default to one for each shuffle partition.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    found = {r[0]: r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()}  # one row for each partition
    partition_sizes = np.array([found.get(i, 0) for i in range(max(found, default=-1) + 1)], dtype=np.int64)
    per_shard = blocks_per_shard or -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    shard_sizes = even_sizes(int(partition_sizes.sum()), shards)
    block_sizes = np.concatenate([even_sizes(int(n), per_shard) for n in shard_sizes])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each row its block, in column shard, and its place among the block's rows, in column slot."""
        partition, at = TaskContext.get().partitionId(), 0
        size = int(partition_sizes[partition]) if partition < len(partition_sizes) else 0
        if size:
            counts, before = rows_for_blocks(partition_sizes, block_sizes, partition, seed)
            order = np.random.default_rng([seed, 1, partition]).permutation(size)
            blocks = np.repeat(np.arange(len(counts)), counts)[order]
            places = np.concatenate([np.arange(a, a + n) for a, n in zip(before, counts, strict=True)])[order]
        for batch in batches:
            if at + len(batch) > size:
                break
            yield with_numbers(batch, blocks[at : at + len(batch)], places[at : at + len(batch)])
            at += len(batch)
        if at != size or next(iter(batches), None) is not None:
            raise RuntimeError("the partitions of the table changed between two reads; write it to files first")

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order: dict[int, np.ndarray] = {}
        for batch in batches:
            blocks, slots = batch.column("shard").to_numpy(), batch.column("slot").to_numpy().copy()
            for block in np.unique(blocks).tolist():
                if block not in order:
                    first = int(block_sizes[block // per_shard * per_shard : block].sum())
                    order = {block: first + np.random.default_rng([seed, 2, block]).permutation(int(block_sizes[block]))}
                own = blocks == block
                slots[own] = order[block][slots[own]]
            yield with_numbers(batch.drop_columns(["shard", "slot"]), blocks // per_shard, slots)

    schema = StructType([*rows.schema.fields, StructField("shard", LongType()), StructField("slot", LongType())])
    dealt = rows.mapInArrow(deal, schema).repartitionById(len(block_sizes), F.col("shard").cast("int"))
    return dealt.mapInArrow(permute, schema)


def with_numbers(batch: pa.RecordBatch, shard: np.ndarray, slot: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int64()), pa.array(slot, pa.int64())], names=[*batch.schema.names, "shard", "slot"])
