"""Removal of long strings that occur more than once in a corpus.

Every string of `length` bytes contains an anchor: the fragment with the smallest hash among those
inside it. Equal strings have equal anchors at the same place, so repeats meet where anchors are
equal. Strings that follow each other and have the same anchor form a run. Most runs of a repeated
passage recur as a whole and are settled by a hash. Around the ends of a passage they don't; there
the contexts of equal anchors are sorted as suffixes. The order of the suffixes at one column, with
the prefixes that neighbours share, is induced from the order at the next column, as suffix arrays
are built by induced sorting; a string is repeated if a neighbour shares `length` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import TextBlock, _BASE, _BASE_INVERSE, _BYTE_VALUES, _power, mix, span_hashes, text_blocks


def anchored_runs(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, anchor, first and last start, anchor key, run key."""
    data, fragment = block.data, length // 2
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    keys = mix((sums[fragment:] - sums[:-fragment]) * _power(_BASE_INVERSE, len(data) + 1)[: len(data) - fragment + 1])
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    least, width, wanted = (keys & ~bits) | np.arange(len(keys), dtype=np.uint64), 1, length - fragment + 1
    while width < wanted:  # smallest key, and its leftmost place, of ever wider windows
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    left = np.repeat(block.bounds[1:], np.diff(block.bounds))[: len(least)] - np.arange(len(least))
    starts = np.flatnonzero(left >= length)
    if not len(starts):
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    anchors = (least[starts] & bits).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last, anchors = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1], anchors[new]
    run_keys = mix(span_hashes(data, first, last + length) + (anchors - first).astype(np.uint64))
    return block.texts_of(first), anchors, first, last, keys[anchors], run_keys


def induced_repeats(columns: np.ndarray, length: int) -> np.ndarray:
    """For contexts aligned at their anchor (rows; 256 marks the end of a text): whether the string
    that starts at each column also starts at that column of another row."""
    rows, width = columns.shape
    order, shared = np.arange(rows), np.zeros(rows, dtype=np.int64)  # shared[i]: common prefix with row i - 1 of the order
    found = np.zeros((rows, width), dtype=bool)
    for column in range(width - 1, -1, -1):
        letters = columns[order, column]
        moved = np.argsort(letters, kind="stable")
        letters = letters[moved]
        # The smallest shared prefix between two former places, from minima over spans of doubling width.
        minima = [shared]
        while 2 << (len(minima) - 1) <= rows:
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        low, high = moved[:-1] + 1, moved[1:]
        same = np.flatnonzero((letters[1:] == letters[:-1]) & (letters[1:] < 256))
        level = np.frexp((high[same] - low[same] + 1).astype(np.float64))[1] - 1
        new = np.zeros(rows, dtype=np.int64)
        for k in np.unique(level).tolist():
            at = same[level == k]
            new[at + 1] = 1 + np.minimum(minima[k][low[at]], minima[k][high[at] - (1 << k) + 1])
        order, shared = order[moved], new
        long = np.flatnonzero(shared >= length)
        found[order[long], column] = True
        found[order[long - 1], column] = True
    return found


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", contexts_at_once: int = 20_000) -> DataFrame:
    """Removes every byte that a string of `length` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes, NULL counts as empty, and no string crosses from one text to another. All
    strings are judged on the input; repeated rows are repeats of each other. Returns the id, n_bytes,
    removed (start and end of each maximal run) and kept (the other bytes, joined). Contexts of one
    anchor are sorted together; a task holds `contexts_at_once` or, if there are more, those of one anchor.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column), text.alias("text")).withColumn("row", F.xxhash64(id_column, "text"))
    before, after = length // 2 + 1, length

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                texts, anchors, first, last, key, run = anchored_runs(block, length)
                zero = block.bounds[texts]
                yield pa.RecordBatch.from_arrays([pa.array(batch.column(0).to_numpy()[block.first_row + texts]), *(pa.array((x - zero).astype(np.int32)) for x in (anchors, first, last)), pa.array(key.view(np.int64)), pa.array(run.view(np.int64))], names=["row", "anchor", "first", "last", "key", "run"])

    runs = keyed.select("row", "text").mapInArrow(find_runs, "row long, anchor int, first int, last int, key long, run long")
    by_key, by_run = Window.partitionBy("key"), Window.partitionBy("key", "run")
    runs = runs.withColumn("of_key", F.count("*").over(by_key)).where(F.col("of_key") > 1)
    runs = runs.withColumn("copies", F.count("*").over(by_run)).withColumn("number", F.row_number().over(by_run.orderBy("row", "first"))).withColumn("fewest", F.min("copies").over(by_key))
    runs = runs.select("row", "anchor", "first", "last", "key", "copies", ((F.col("fewest") == 1) & (F.col("number") == 1)).alias("sorted")).checkpoint()

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("key", "row", "anchor", "first", "last", "open", "context")}
            for row, data, places in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                for p in places:
                    low = max(p["first"], p["anchor"] - before)
                    for name, value in zip(rows, (p["key"], row, p["anchor"], low, p["last"], p["copies"] == 1, data[low : p["last"] + length]), strict=True):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("key", pa.int64()), ("row", pa.int64()), ("anchor", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("open", pa.bool_()), ("context", pa.binary())]))

    places = runs.where("sorted").groupBy("row").agg(F.collect_list(F.struct("key", "anchor", "first", "last", "copies")).alias("places"))  # no more than a text has anchors
    with_text = keyed.select("row", "text").join(places, "row").dropDuplicates(["row"])
    contexts = with_text.select("row", "text", "places").mapInArrow(cut_contexts, "key long, row long, anchor int, first int, last int, open boolean, context binary")

    def settle(rows: list[dict]) -> pa.RecordBatch:
        columns = np.full((len(rows), before + after), 256, dtype=np.int16)
        for i, r in enumerate(rows):
            at = before - (r["anchor"] - r["first"])
            columns[i, at : at + len(r["context"])] = np.frombuffer(r["context"], dtype=np.uint8)
        found = induced_repeats(columns, length)
        out: dict[str, list[int]] = {"row": [], "first": [], "last": []}
        for i, r in enumerate(rows):
            starts = np.flatnonzero(found[i]) if r["open"] else []
            if len(starts):
                cuts = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.concatenate([[0], cuts + 1])].tolist(), starts[np.concatenate([cuts, [len(starts) - 1]])].tolist(), strict=True):
                    for name, value in zip(out, (r["row"], a - before + r["anchor"], b - before + r["anchor"]), strict=True):
                        out[name].append(value)
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([("row", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))

    def sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if len(waiting) >= contexts_at_once and waiting[-1]["key"] != r["key"]:
                    yield settle(waiting)
                    waiting = []
                waiting.append(r)
        if waiting:
            yield settle(waiting)

    edges = contexts.repartition("key").sortWithinPartitions("key").mapInArrow(sort_contexts, "row long, first int, last int")
    repeated = runs.where("copies > 1").select("row", "first", "last").union(edges).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("strings"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for data, strings in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                spans: list[dict] = []
                for s in strings or []:
                    if spans and s["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], s["last"] + length)
                    else:
                        spans.append({"start": s["first"], "end": s["last"] + length})
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], names=[id_column, "n_bytes", "removed", "kept"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return keyed.join(repeated, "row", "left").select(id_column, "text", "strings").mapInArrow(
        remove, f"{id_column} {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
