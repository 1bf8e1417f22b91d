"""Benchmark items found in documents, also with small edits.

An item is cut into fragments of eight bytes. An edit changes one of them at most, so a passage within
the edits allowed keeps some intact and nearly in line. Every place where that is so is compared by its
exact edit distance, and no match is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import LOWER_ASCII, TextBlock, text_blocks

FRAGMENT = 8  # bytes, so that a fragment is one 64-bit number


def edits_allowed(size: int, share: float) -> int:
    return int(size * share)


def distance_within(item: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """The smallest edit distance of the item to any part of the text, and where that part ends, if it
    is at most `most`. Bit-parallel over the item (Myers)."""
    exact = text.find(item)
    if exact >= 0:
        return 0, exact + len(item)
    where: dict[int, int] = defaultdict(int)
    for i, letter in enumerate(item):
        where[letter] |= 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance, best = every, 0, len(item), (most + 1, 0)
    for end, letter in enumerate(text, 1):
        equal = where[letter] if letter in where else 0
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, less = minus | (~(across | plus) & every), plus & across
        distance += 1 if up & top else -1 if less & top else 0
        up, less = (up << 1) & every, (less << 1) & every
        plus, minus = less | (~(down | up) & every), up & down
        best = min(best, (distance, end))
    return best if best[0] <= most else None


class ItemIndex:
    """Fragments of benchmark items (lower case in A-Z)."""

    def __init__(self, items: list[tuple[object, bytes]], share: float):
        self.items, self.share = items, share
        cut = [(int.from_bytes(text[o : o + FRAGMENT], "little"), i, o) for i, (_, text) in enumerate(items) for o in range(0, len(text) - FRAGMENT + 1, FRAGMENT)]
        table = np.array(sorted(cut), dtype=[("value", np.uint64), ("item", np.int64), ("offset", np.int64)])
        self.values, self.first, self.counts = np.unique(table["value"], return_index=True, return_counts=True)
        self.owners, self.offsets = table["item"], table["offset"]
        self.sizes = np.array([len(text) for _, text in items], dtype=np.int64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self._slot(self.values)] = True
        #: Fragments that stay intact under the most edits.
        self.intact = np.array([n // FRAGMENT - edits_allowed(n, share) for n in self.sizes.tolist()], dtype=np.int64)
        if self.intact.min() < 1:
            raise ValueError(f"edits of {share} of the bytes may leave no {FRAGMENT} bytes of an item intact; allow fewer, or longer items only")
        self.width = int(self.sizes.max())

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def candidates(self, data: np.ndarray, block: TextBlock) -> list[tuple[int, int, int, int]]:
        """(text, item, first place, last place) where enough of an item's fragments are intact and in line."""
        if len(data) < FRAGMENT:
            return []
        grams = np.ndarray(len(data) - FRAGMENT + 1, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
        hits = np.flatnonzero(self.maybe[self._slot(grams)])
        at = np.minimum(np.searchsorted(self.values, grams[hits]), len(self.values) - 1)
        exact = self.values[at] == grams[hits]
        hits, at = hits[exact], at[exact]
        if not len(hits):
            return []
        n = self.counts[at]
        rows = np.repeat(self.first[at] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        position, item = np.repeat(hits, n), self.owners[rows]
        text = block.texts_of(position)
        place = position - self.offsets[rows]
        found: set[tuple[int, int, int, int]] = set()
        in_text = place - block.bounds[text]  # what is found must not depend on the texts before
        band = np.maximum(1, (self.sizes[item] * self.share).astype(np.int64))
        for shift in (0, 1):  # two overlapping divisions, so that no group of near places is parted in both
            bucket = (in_text + shift * band + self.width) // (2 * band)
            order = np.lexsort((place, bucket, item, text))
            starts = np.ones(len(order), dtype=bool)
            starts[1:] = np.any([np.diff(key[order]) != 0 for key in (bucket, item, text)], axis=0)
            first = np.flatnonzero(starts)
            last = np.append(first[1:], len(order)) - 1
            good = last - first + 1 >= self.intact[item[order[first]]]
            low, high = order[first[good]], order[last[good]]
            found.update(zip(text[low].tolist(), item[low].tolist(), place[low].tolist(), place[high].tolist(), strict=True))
        return sorted(found)

    def matches(self, block: TextBlock) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) in bytes; the best place of each item in each text."""
        data = LOWER_ASCII[block.data]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, low, high in self.candidates(data, block):
            size, zero = int(self.sizes[item]), int(block.bounds[text])
            most = edits_allowed(size, self.share)
            a = max(zero, low - most)
            end = distance_within(self.items[item][1], data[a : min(int(block.bounds[text + 1]), high + size + most)].tobytes(), most)
            if end:
                new = (end[0], max(0, a + end[1] - size - zero), a + end[1] - zero)
                best[text, item] = min(best.get((text, item), new), new)
        return [(text, item, start, end, edits) for (text, item), (edits, start, end) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.1, shortest: int = 40, items_at_once: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item with edits up to `share` of its bytes.

    Returns the document's id, item_id, start and end (bytes; exact where there are no edits) and edits,
    for the best place of each item in each document. A-Z count as a-z. Items that are NULL or shorter
    than `shortest` bytes prove nothing and match nothing, as do NULL and empty texts. Items that are
    equal are all named; repeated documents give repeated rows. Larger benchmarks are searched
    `items_at_once` items at a time. If `share` may leave no eight bytes of some item intact, the search fails.
    """
    usable = benchmark.where(F.octet_length("text") >= shortest).select("item_id", "text")
    parts = max(1, -(-usable.count() // items_at_once))
    id_type, item_type = docs.schema[id_column].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()  # about items_at_once rows
        items = [(r[0], bytes(LOWER_ASCII[np.frombuffer(r[1].encode(), np.uint8)])) for r in rows]

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, share) if items else None
            for batch in batches:
                for block in text_blocks(batch.column(1)) if index else ():
                    out = index.matches(block)
                    ids = batch.column(0).take(pa.array([block.first_row + m[0] for m in out], pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([items[m[1]][0] for m in out], item_kind), *(pa.array([m[k] for m in out], pa.int64()) for k in (2, 3, 4))], names=[id_column, "item_id", "start", "end", "edits"])

        item_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
        some = docs.select(id_column, text_column).mapInArrow(search, f"{id_column} {id_type}, item_id {item_type}, start long, end long, edits long")
        found = some if found is None else found.union(some)
    return found
