"""Packing documents into training sequences of equal length.

Each task packs the documents of its own partition, so nothing is shuffled. Documents are cut
into full sequences; what remains of each is spread over windows by multiway differencing
(Karmarkar and Karp): partial partitions with opposing imbalances are merged until one is left,
whose windows have nearly equal sums. What exceeds a window's capacity is cut off and fills the
free ends of others, so less than one sequence of padding is left in a partition.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import text_blocks
from cohortcast.llm.token_ids import encoder


def balanced_windows(lengths: list[int], count: int) -> list[list[int]]:
    """Deal items into `count` windows with nearly equal sums; returns the items' positions for each."""
    # A partial partition is its windows with a positive sum, largest first: (sum, tree of items).
    heap = [(-n, i, [(n, i)]) for i, n in enumerate(lengths) if n > 0]
    heapq.heapify(heap)
    turn = len(lengths)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = max(0, count - len(b))
        merged = a[:free] + b[: max(0, count - len(a))]
        for i in range(free, len(a)):  # the largest of one meets the smallest of the other
            other = b[count - 1 - i]
            merged.append((a[i][0] + other[0], (a[i][1], other[1])))
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == count else 0
        heapq.heappush(heap, (least - merged[0][0], turn, merged))
        turn += 1
    windows = []
    for _, tree in heap[0][2] if heap else []:
        items, todo = [], [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo += node
            else:
                items.append(node)
        windows.append(sorted(items))
    return windows


def packed_windows(lengths: list[int], capacity: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Windows of (item, start in it, length), none over capacity, and the pieces left over.

    There are as many windows as the items can fill. If they are the last items, the number rises
    until capacity is no longer exceeded and nothing is left over.
    """
    total = sum(lengths)
    count = total // capacity
    while last and count * capacity < total:
        count += 1
    if not count:
        return [], [(i, 0, n) for i, n in enumerate(lengths)]
    windows, over = [], []
    for items in balanced_windows(lengths, count):
        window, room = [], capacity
        for i in items:
            kept = min(room, lengths[i])
            if kept:
                window.append((i, 0, kept))
            if kept < lengths[i]:
                over.append((i, kept, lengths[i] - kept))
            room -= kept
        windows.append(window)
    windows += [[] for _ in range(count - len(windows))]
    for window in windows:
        room = capacity - sum(n for _, _, n in window)
        while room and over:
            i, start, n = over.pop()
            kept = min(room, n)
            window.append((i, start, kept))
            if kept < n:
                over.append((i, start + kept, n - kept))
            room -= kept
    return [w for w in windows if w], over


SCHEMA = "doc_id {id_type}, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_length: int = 1024, end_id: int = 0, windows_at_once: int = 256) -> DataFrame:
    """Cut the token ids of all documents into pieces and place them in sequences.

    Returns one row for each piece: doc_id, start (ids of the document before the piece),
    doc_tokens (ids of the whole document with its end id), sequence_id, offset in the sequence
    (without gaps from 0) and ids (little-endian unsigned 32-bit integers). NULL and empty texts
    give the end id alone. Repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns are ignored. `windows_at_once` bounds the ids that a task holds.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        next_id = TaskContext.get().partitionId() << 33
        pending: list[tuple[object, int, int, np.ndarray]] = []  # document, start, all its ids, ids of the piece
        rows: dict[str, list] = defaultdict(list)

        def place(piece: tuple[object, int, int, np.ndarray], sequence: int, offset: int) -> None:
            for name, value in zip(("doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"), (*piece[:3], sequence, offset, piece[3].tobytes()), strict=True):
                rows[name].append(value)

        def settle(last: bool) -> None:
            nonlocal next_id, pending
            windows, over = packed_windows([len(p[3]) for p in pending], sequence_length, last)
            part = lambda i, start, n: (pending[i][0], pending[i][1] + start, pending[i][2], pending[i][3][start : start + n])
            for window in windows:
                offset = 0
                for i, start, n in window:
                    place(part(i, start, n), next_id, offset)
                    offset += n
                next_id += 1
            pending = [part(*x) for x in over]

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], type=id_arrow), *(pa.array(rows[c], pa.int64()) for c in ("start", "doc_tokens", "sequence_id", "offset")), pa.array(rows["ids"], pa.binary())], names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return batch

        id_arrow, waiting = None, 0
        for batch in batches:
            id_arrow = batch.column(0).type
            keys = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                ids, bounds = encode(block)
                for i in range(len(block)):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
                    key, full = keys[block.first_row + i], len(own) // sequence_length * sequence_length
                    for start in range(0, full, sequence_length):
                        place((key, start, len(own), own[start : start + sequence_length]), next_id, 0)
                        next_id += 1
                    if full < len(own):
                        pending.append((key, full, len(own), own[full:]))
                        waiting += len(own) - full
                    if waiting >= windows_at_once * sequence_length:
                        settle(last=False)
                        waiting = sum(len(p[3]) for p in pending)
                yield taken()
        if id_arrow is not None:
            settle(last=True)
            yield taken()

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, SCHEMA.format(id_type=id_type))
