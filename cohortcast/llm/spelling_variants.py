"""Groups spelling variants: words that are one edit from a much more frequent word.

One inserted or deleted letter changes the letter counts of a word by one, a replaced letter by two.
So the words near a given one lie in a small ball around its vector of letter counts. Words of each
length are kept in k-d trees over those vectors, whose splits ask whether a letter occurs so many
times; a search leaves out every box that more than one or two splits part from the word, and the
order of the letters decides among the rest. The upper part of each tree says which task a word goes
to, so no task holds more than a bounded share of the words of a length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import LOWER_ASCII, TextBlock, span_hashes, text_blocks, word_spans

_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: The first byte of the UTF-8 form of U+00C0 to U+00FF, which only those characters have.
_ACCENTED = 0xC3
#: Letters a to z count on their own; the others share twelve counters.
_COUNTER = np.where((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A), np.arange(256) - 0x61, 26 + np.arange(256) % 12)


def _long_words(block: TextBlock, shortest: int) -> tuple[np.ndarray, ...]:
    """Start, end and text of each run of letters in `data`, the lower-cased text with blanks between runs."""
    accented = block.data == _ACCENTED
    inside = _LETTER[block.data] | accented
    inside[1:] |= accented[:-1]
    data = np.where(inside, LOWER_ASCII[block.data], np.uint8(0x20))
    starts, ends, texts = word_spans(block, data)
    extra = np.concatenate([[0], np.cumsum(accented)])
    long = ends - starts - extra[ends] + extra[starts] >= shortest
    return data, starts[long], ends[long], texts[long]


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, slip: int = 97) -> DataFrame:
    """word and n: all words of at least `shortest` letters that occur `least` times or more.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z as a-z. To give every corpus some known
    misspellings, one letter is left out of a word throughout a document where `slip` divides the
    checksum of "doc_id:word"; the checksum also names the letter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1), block_bytes=1_000_000):
                data, starts, ends, texts = _long_words(block, shortest)
                if not len(starts):
                    continue
                _, first, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                pairs, times = np.unique(texts * len(words) + where, return_counts=True)
                text, word = np.divmod(pairs, len(words))
                begun = [crc32(f"{'' if ids[block.first_row + i] is None else ids[block.first_row + i]}:".encode()) for i in range(len(block))]
                sums = np.fromiter((crc32(words[w], begun[t]) for t, w in zip(text.tolist(), word.tolist(), strict=True)), np.int64, len(word))
                slips = np.flatnonzero(sums % slip == 0)
                n = np.bincount(word, times, len(words)).astype(np.int64) - np.bincount(word[slips], times[slips], len(words)).astype(np.int64)
                found = [w.decode() for w in words]
                for i in slips.tolist():
                    whole = found[word[i]]
                    at = int(sums[i]) % len(whole)
                    found.append(whole[:at] + whole[at + 1 :])
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.concatenate([n, times[slips]]))], names=["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where((F.col("n") > 0) & (F.length("word") >= shortest))
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letters(words: list[str], size: int) -> np.ndarray:
    """Words of one length as rows of letters, all of which are below U+0100."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), size)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """Letter counts as 64 bits: whether each counter is at least one, and for a to z at least two.

    The bits in which two words differ are never more than the sum of differences of their counts.
    """
    counts, row = np.zeros((len(rows), 38), np.int32), np.arange(len(rows))
    for column in rows.T:
        counts[row, _COUNTER[column]] += 1
    return np.packbits(np.hstack([counts >= 1, counts[:, :26] >= 2]), axis=1).view(np.uint64)[:, 0]


class LetterTree:
    """A k-d tree over letter counts; each split is one of their 64 bits, the one nearest to halving the words."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, members: np.ndarray, leaf_size: int) -> int | tuple:
        if len(members) > leaf_size:
            some = counts[members[:: -(-len(members) // 1_000)]]
            held = (some[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(axis=0, dtype=np.int64)
            bit = np.uint64(np.argmin(np.abs(2 * held - len(some))))
            side = (counts[members] >> bit & np.uint64(1)).astype(bool)
            if side.any() and not side.all():
                return bit, self._grow(counts, members[~side], leaf_size), self._grow(counts, members[side], leaf_size)
        self.leaves.append(members)
        return len(self.leaves) - 1

    def near(self, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of all counts that at most `radius` splits part from it."""
        todo = [(self._root, np.arange(len(counts)), np.full(len(counts), radius, np.int8))]
        while todo:
            node, some, left = todo.pop()
            if not len(some):
                continue
            if isinstance(node, int):
                yield node, some
                continue
            side = (counts[some] >> node[0] & np.uint64(1)).astype(np.int8)
            for child, across in ((node[1], side), (node[2], 1 - side)):
                rest = left - across
                able = rest >= 0
                todo.append((child, some[able], rest[able]))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in exactly one letter."""
    return (a != b).sum(axis=1) == 1


def one_missing(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether each row of `short` is that of `long`, one letter longer, without some letter."""
    size = short.shape[1]
    ahead, behind = long[:, :-1] != short, long[:, 1:] != short
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), size)
    last = np.where(behind.any(axis=1), size - 1 - behind[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(queries: np.ndarray, points: np.ndarray, tree: LetterTree, counts: np.ndarray, pairs_at_once: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """All (query, point) that one edit parts; queries are as long as the points, or one letter longer."""
    longer = queries.shape[1] > points.shape[1]
    radius, edited, own = (1, one_missing, letter_counts(queries)) if longer else (2, one_replaced, letter_counts(queries))
    found, waiting, some = [(np.empty(0, np.int64),) * 2], 0, []

    def checked() -> tuple[np.ndarray, np.ndarray]:
        q, p = (np.concatenate(x) for x in zip(*some, strict=True))
        good = edited(queries[q], points[p])
        return q[good], p[good]

    for leaf, near in tree.near(own, radius):
        members = tree.leaves[leaf]
        for low in range(0, len(near), 1 + pairs_at_once // len(members)):
            part = near[low : low + 1 + pairs_at_once // len(members)]
            q, p = np.nonzero(np.bitwise_count(own[part][:, None] ^ counts[members]) <= radius)
            some.append((part[q], members[p]))
            waiting += len(q)
            if waiting >= pairs_at_once:
                found.append(checked())
                waiting, some = 0, []
    if some:
        found.append(checked())
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of a box: how many words of the box are near it, and the most frequent of them."""
    size, words, n = table["size"][0].as_py(), np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    lengths, member = np.fromiter(map(len, words), np.int64, len(words)), table["member"].to_numpy()
    points, same, longer = np.flatnonzero(member), np.flatnonzero(lengths == size), np.flatnonzero(lengths > size)
    pairs = [(np.empty(0, np.int64),) * 2]
    if len(points):
        rows = letters(words[points], size)
        counts = letter_counts(rows)
        tree = LetterTree(counts, 32)
        for queries, length in ((same, size), (longer, size + 1)):
            if len(queries):
                q, p = near_pairs(letters(words[queries], length), rows, tree, counts)
                pairs.append((queries[q], points[p]))
                if length > size:
                    pairs.append((points[p], queries[q]))
    word, near = (np.concatenate(x) for x in zip(*pairs, strict=True))
    place = np.empty(len(words), np.int64)
    order = np.lexsort((words.astype(str), -n)) if len(word) else np.arange(len(words))
    place[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, word, place[near])
    some = np.flatnonzero(best < len(words))
    best = order[best[some]]
    return pa.table({"word": pa.array(words[some], pa.string()), "n_near": np.bincount(word, minlength=len(words))[some], "near_n": n[best], "near_word": pa.array(words[best], pa.string())})


def near_words(words: DataFrame, box_words: int = 50_000, most_sampled: int = 200_000) -> DataFrame:
    """word, n_near, near_n and near_word (the most frequent, then smallest, near word) where there is any.

    `words` has word and n, each word once. The upper splits are fitted to about `most_sampled` words so
    that a box gets about `box_words` words of its own.
    """
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}  # one row for each length
    share = max(1, -(-sum(sizes.values()) // most_sampled))
    sample: dict[int, list[str]] = {}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toLocalIterator():
        if sizes[len(row[0])] > box_words:
            sample.setdefault(len(row[0]), []).append(row[0])
    trees = {size: LetterTree(letter_counts(letters(some, size)), max(1, len(some) * box_words // sizes[size])) for size, some in sample.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter(map(len, batch.column(0).to_pylist()), np.int64, batch.num_rows)
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(letters(rows.column(0).to_pylist(), length))
                for size, radius in ((length, 2), (length - 1, 1)):
                    if size not in sizes:
                        continue
                    tree = trees.get(size)
                    home = np.zeros(len(counts), np.int64)
                    for box, some in tree.near(counts, 0) if tree and size == length else ():
                        home[some] = box
                    for box, some in tree.near(counts, radius) if tree else ((0, np.arange(len(counts))),):
                        part, fill = rows.take(pa.array(some)), np.full(len(some), size)
                        yield pa.RecordBatch.from_arrays([pa.array(fill), pa.array(np.full(len(some), box)), pa.array((home[some] == box) & (size == length)), part.column(0), part.column(1)], names=["size", "box", "member", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "size long, box long, member boolean, word string, n long")
    found = dealt.groupBy("size", "box").applyInArrow(_near_words, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.word").alias("near_word"))


def spelling_groups(docs: DataFrame, ratio: int = 2) -> DataFrame:
    """All words of `word_counts` with the word that each is a variant of.

    Returns word, form (the most frequent word within one edit, if it is at least `ratio` times as
    frequent), root (where the forms end), n, n_near and form_n. NULL and empty texts have no words;
    repeated rows count again; an empty table gives no rows; other columns are ignored.
    """
    words = word_counts(docs).checkpoint()
    near = words.join(near_words(words), "word", "left")
    variant = F.col("near_n") >= ratio * F.col("n")
    known = near.select("word", F.when(variant, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(variant, F.col("near_n")).alias("form_n")).checkpoint()
    roots = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # every round doubles the steps taken, and each step at least doubles n
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
