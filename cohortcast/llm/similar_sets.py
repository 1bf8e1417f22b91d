"""Groups of documents that share most of their word shingles.

An exact size-aware join. Equal sets are one node. Small sets meet in equal subsets: a set gives a key
for itself and for each subset that lacks one shingle. Large sets meet in inverted lists, which hold
only the rarest shingles of each set, as many as two similar sets cannot both do without (prefix
filtering). A sum of costs by set size, from the words' frequencies, decides where lists take over.
Lists are scanned three times: first every member is compared with one leader, then with another, then
only pairs that are not connected yet and whose sketches do not rule them out, so a list of many near copies does not lead to
all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import smallest_members
from cohortcast.llm.text_arrays import LOWER_ASCII, TextBlock, mix, shingle_hashes, span_hashes, text_blocks, word_spans
from cohortcast.operators.joins import broadcast_if_small

COUNTER_BITS = 20
#: Longs of 64 parities each that sketch a set: bit i says whether an odd number of shingles falls in bin i.
PARITY_LONGS = 8
#: Bins of a larger sketch, which counts the shingles in each.
HISTOGRAM_BINS = 1024
#: Pairs of histograms that are compared at once.
PAIRS_AT_ONCE = 500


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER_ASCII[block.data]
    starts, ends, texts = word_spans(block, data)
    return span_hashes(data, starts, ends), texts


def _counter(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def word_frequencies(docs: DataFrame, text_column: str) -> np.ndarray:
    """How frequent words are in all texts, as 16 times the logarithm to base 2 of their occurrences.

    Words share 2 ** COUNTER_BITS counters by their hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(_counter(_words(block)[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    rows = docs.select(text_column).mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each counter
    out = np.zeros(1 << COUNTER_BITS, dtype=np.int16)
    out[rows["counter"].to_numpy()] = np.round(16 * np.log2(rows["n"].to_numpy() + 1))
    return out


def shingle_sets(block: TextBlock, n: int, rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, the rarest first: hashes, texts and frequency ranks.

    A text with fewer than n words has its whole sequence as its only shingle.
    """
    words, texts = _words(block)
    counts = np.bincount(texts, minlength=len(block))
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    whole = np.flatnonzero(texts[n - 1 :] == texts[: max(0, len(texts) - n + 1)])
    hashes, owners, at, lengths = [shingle_hashes(words, n)[whole]], [texts[whole]], [whole], [np.full(len(whole), n)]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        hashes.append(mix(shingle_hashes(words, k)[first[short]] + np.uint64(k)) if len(short) else np.empty(0, np.uint64))
        owners.append(short)
        at.append(first[short])
        lengths.append(np.full(len(short), k))
    hashes, owners, at, lengths = map(np.concatenate, (hashes, owners, at, lengths))
    ranks = np.zeros(len(hashes), dtype=np.int64)
    if rarity is not None and len(words):
        logs = np.concatenate([[0], np.cumsum(rarity[_counter(words)], dtype=np.int64)])
        ranks = (logs[at + lengths] - logs[at]) // lengths
    order = np.lexsort((hashes, ranks, owners))
    hashes, owners, ranks = hashes[order], owners[order], ranks[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new], ranks[new]


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes share if 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def largest_small_size(percent: int) -> int:
    """Up to this size, similar sets have an equal subset that lacks one shingle of each at most."""
    size = 1
    while all(size + 1 - least_overlap(other, size + 1, percent) <= 1 for other in range(-(-percent * (size + 1) // 100), size + 2)):
        size += 1
    return size


def set_keys(docs: DataFrame, n: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Of every document: id, size, set_key (equal for equal sets), the rarest shingles, the keys of
    subsets (small sets only), list_cost (the estimated length of the lists it would be in), parities and histogram."""
    rarity, small = word_frequencies(docs, text_column), largest_small_size(percent)
    id_type = docs.schema[id_column].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, texts, ranks = shingle_sets(block, n, rarity)
                sizes = np.bincount(texts, minlength=len(block))
                ends = np.cumsum(sizes)
                own = mix(hashes + np.uint64(1))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (own, mix(own))]
                total, second = ((s[ends] - s[ends - sizes]) for s in sums)
                prefix = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                place = np.arange(len(hashes)) - (ends - sizes)[texts]
                rare = place < prefix[texts]
                cost = np.bincount(texts[rare], weights=2.0 ** (ranks[rare] / 16), minlength=len(block)).astype(np.float64)  # whole numbers where no text has a word
                few = sizes[texts] <= small
                lacking = mix(total[texts[few]] - own[few] + (sizes[texts[few]] - 1).astype(np.uint64))
                itself = mix(total + sizes.astype(np.uint64))
                as_lists = lambda values, owners: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(block)))]), pa.int32()), pa.array(values.view(np.int64)))
                bins = PARITY_LONGS * 64
                odd = np.bincount(texts * bins + (hashes % np.uint64(bins)).astype(np.int64), minlength=len(block) * bins).astype(np.uint8) & 1
                parities = np.packbits(odd.reshape(-1, bins), axis=1).view(np.int64).ravel()
                in_bins = np.bincount(texts * HISTOGRAM_BINS + (hashes >> np.uint64(32)).astype(np.int64) % HISTOGRAM_BINS, minlength=len(block) * HISTOGRAM_BINS)
                histograms = np.minimum(in_bins, 255).astype(np.uint8).reshape(-1, HISTOGRAM_BINS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)), pa.array(sizes, pa.int64()),
                    pa.array([x.tobytes() for x in np.column_stack([total, second])], pa.binary()),
                    as_lists(hashes[rare], texts[rare]), as_lists(lacking, texts[few]), pa.array(itself.view(np.int64)), pa.array(cost),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * PARITY_LONGS, pa.int32()), pa.array(parities)),
                    pa.array([h.tobytes() for h in histograms], pa.binary())],
                    names=["id", "size", "set_key", "rare", "lacking", "itself", "list_cost", "parities", "histogram"])

    return docs.select(id_column, text_column).mapInArrow(describe, f"id {id_type}, size long, set_key binary, rare array<long>, lacking array<long>, itself long, list_cost double, parities array<long>, histogram binary")


def choose_boundary(nodes: DataFrame, percent: int) -> int:
    """The size up to which subsets cost less than inverted lists, summed over all sets."""
    small = largest_small_size(percent)
    costs = {r["size"]: (r["subsets"], r["lists"]) for r in nodes.where(F.col("size") <= small).groupBy("size").agg(F.sum(F.col("size") + 1).alias("subsets"), F.sum("list_cost").alias("lists")).collect()}  # a row for each small size
    total = lambda b: sum(subsets if size <= b else lists for size, (subsets, lists) in costs.items())
    return min(range(small + 1), key=total)


def within_reach(batch: pa.RecordBatch, percent: int) -> pa.Array:
    """Which pairs of sets have histograms that differ by no more than the shingles that only one may have.

    A batch is compared in slices, as widened histograms take many times its own memory.
    """
    parts = []
    for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
        some = batch.slice(at, PAIRS_AT_ONCE)
        x, y = (np.frombuffer(b"".join(some.column(c).to_pylist()), np.uint8).reshape(-1, HISTOGRAM_BINS).astype(np.int16) for c in ("histogram_a", "histogram_b"))
        total = some.column("size_a").to_numpy() + some.column("size_b").to_numpy()
        allowed = total - 2 * -(-percent * total // (100 + percent))
        parts.append(np.abs(x - y).sum(axis=1) <= allowed)
    return pa.array(np.concatenate([np.empty(0, bool), *parts]))


def plausible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that the histograms do not rule out: the counts of two sets differ by no more than
    the shingles that only one of them has."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(within_reach(batch, percent))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("histogram").alias(f"histogram_{side}")), side)
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(keep, f"a {kind}, b {kind}").distinct()


def compare_sets(pairs: DataFrame, docs: DataFrame, n: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough, by their full sets."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, texts, _ = shingle_sets(block, n)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=len(block)))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))], names=["id", "shingles"])

    needed = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias(id_column)).distinct())
    sets = docs.select(id_column, text_column).join(needed, id_column).select(id_column, text_column).mapInArrow(full, f"id {id_type}, shingles array<long>")
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in ("a", "b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    alike = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b").distinct()


def open_pairs(members: DataFrame, nodes: DataFrame, groups: DataFrame | None, leaders: str, percent: int) -> DataFrame:
    """Pairs (a, b) that share a key, belong to different groups so far and may be similar.

    With leaders "smallest" or "random" each member of a key is paired with one other; with "all", with
    every other.
    """
    by_key = Window.partitionBy("key")
    placed = members.select("key", "member.*").withColumn("group", F.col("id"))
    if groups is not None:
        placed = placed.drop("group").join(broadcast_if_small(groups), F.col("id") == F.col("node"), "left").select("key", "id", "size", F.coalesce("component", "id").alias("group"))
        placed = placed.withColumn("least", F.min("group").over(by_key)).withColumn("most", F.max("group").over(by_key)).where(F.col("least") != F.col("most"))
    placed = placed.join(nodes.select("id", "parities"), "id").select("key", F.struct("size", "id", "group", "parities").alias("x")).checkpoint()
    if leaders == "all":
        both = placed.join(placed.select("key", F.col("x").alias("y")), "key")
    else:
        order = F.col("x") if leaders == "smallest" else F.struct(F.xxhash64("key", "x.id"), "x.id")
        both = placed.withColumn("y", F.min_by("x", order).over(by_key))
    x, y = F.col("x"), F.col("y")
    total = x["size"] + y["size"]
    least = F.floor((percent * total + 99 + percent) / (100 + percent))
    # Bins with different parities are no more than the shingles that only one of the two sets has.
    different = sum((F.bit_count(x["parities"][i].bitwiseXOR(y["parities"][i])) for i in range(PARITY_LONGS)), F.lit(0))
    open_ = (x["group"] < y["group"] if leaders == "all" else x["group"] != y["group"]) & (F.least(x["size"], y["size"]) >= least) & (different <= total - 2 * least)
    return both.where(open_).select(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")).distinct()


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, n_shingles and component_id.

    Two documents are linked if 100 * intersection >= percent * union of their sets of n-word shingles
    (A-Z in lower case; words are runs of anything but ASCII white space). component_id is the smallest
    id that links lead to, the document's own included. Texts that are NULL or have no word are linked
    with nothing. Documents with equal ids count as one; a NULL id has a NULL component.
    """
    keys = set_keys(docs, n, percent, id_column, text_column).checkpoint()
    filled = keys.where((F.col("size") > 0) & F.col("id").isNotNull())
    nodes = filled.groupBy("set_key").agg(F.min(F.struct("id", "size", "rare", "lacking", "itself", "list_cost", "parities", "histogram")).alias("n")).select("set_key", "n.*").checkpoint()
    boundary = choose_boundary(nodes, percent)
    subsets = F.when(F.col("size") <= boundary, F.concat("lacking", F.array("itself"))).otherwise(F.expr("cast(array() as array<long>)"))
    lists = F.when(100 * F.col("size") >= percent * (boundary + 1), F.col("rare")).otherwise(F.expr("cast(array() as array<long>)"))
    members = nodes.select(F.explode(F.array_distinct(F.concat(subsets, lists))).alias("key"), F.struct("size", "id").alias("member"))
    by_key = Window.partitionBy("key")
    ends = members.withColumn("least", F.min("member").over(by_key)).withColumn("most", F.max("member").over(by_key))
    members = ends.where(F.col("least") != F.col("most")).select("key", "member").checkpoint()
    links = tried = None
    for leaders in ("smallest", "random", "all"):
        pairs = open_pairs(members, nodes, None if links is None else smallest_members(links).checkpoint(), leaders, percent)
        pairs = (pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")).checkpoint()
        found = compare_sets(plausible_pairs(pairs, nodes, percent).checkpoint(), docs, n, percent, id_column, text_column).checkpoint()
        links, tried = (found, pairs) if links is None else (links.union(found), tried.union(pairs))
    groups = smallest_members(links)

    labelled = nodes.select("set_key", "id").join(broadcast_if_small(groups.checkpoint()), F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return keys.select("id", "size", F.when(F.col("size") > 0, F.col("set_key")).alias("set_key")).join(labelled, "set_key", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
