"""Ranked search: the documents that match each of many queries best.

One pass counts how many documents hold each query term. A second turns the documents of every
partition into posting lists and finds each query's best documents there; Spark merges them.

Within a partition two ways of searching work together. A query's short lists are summed term by
term into accumulators. These then act as one more list, with their highest sum as its bound, beside
the long lists, which are read document by document: lists whose bounds together can't reach the
k-th best score found so far are only looked into for documents that other lists have brought up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import LOWER_ASCII, TextBlock, runs, span_hashes, text_blocks, word_spans

#: Digits, letters and everything outside ASCII make up terms; anything else parts them.
_TERM_BYTES = np.where(np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]), LOWER_ASCII, 0x20).astype(np.uint8)

#: Share of the average length in a document's norm, in hundredths.
LENGTH_WEIGHT = 90


def hashed_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every term, in order."""
    data = _TERM_BYTES[block.data]
    starts, ends, texts = word_spans(block, data)
    return texts, span_hashes(data, starts, ends)


@dataclass(frozen=True)
class Queries:
    """Queries as term numbers: those of query i are terms[bounds[i]:bounds[i + 1]]."""

    ids: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray  # of each term, ascending

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        """Rows that share an id make one query, with the terms of all their texts, once each."""
        coded = ids.dictionary_encode(null_encoding="encode")
        owners, found = coded.indices.to_numpy(), [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for block in text_blocks(texts):
            rows, hashes = hashed_terms(block)
            found.append((owners[block.first_row + rows], hashes))
        owner, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
        distinct, terms = np.unique(hashes, return_inverse=True)
        pairs = np.unique(owner * max(1, len(distinct)) + terms)
        owner, terms = np.divmod(pairs, max(1, len(distinct)))
        return cls(coded.dictionary, np.searchsorted(owner, np.arange(len(coded.dictionary) + 1)), terms, distinct)

    def counted(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query terms in a block, as (term, text, occurrences), and the number of all terms in each text."""
        texts, hashes = hashed_terms(block)
        size = np.bincount(texts, minlength=len(block))
        if not len(self.hashes):
            return *(np.empty(0, np.int64) for _ in range(3)), size
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        pairs, times = np.unique(at[known] * len(block) + texts[known], return_counts=True)
        return *np.divmod(pairs, len(block)), times, size


@dataclass
class Segment:
    """Posting lists of some documents: of term t, docs and impacts at bounds[t]:bounds[t + 1]."""

    bounds: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    count: int
    highest: np.ndarray = field(init=False)

    def __post_init__(self):
        self.highest = np.zeros(len(self.bounds) - 1, np.int64)
        filled = np.flatnonzero(np.diff(self.bounds))
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.impacts, self.bounds[filled])

    def accumulated(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold any of the terms, ascending, with their summed impacts."""
        at = runs(self.bounds[terms + 1] - self.bounds[terms], self.bounds[terms])
        docs, where = np.unique(self.docs[at], return_inverse=True)
        return docs, np.bincount(where, weights=self.impacts[at], minlength=len(docs)).astype(np.int64)

    def best(self, terms: np.ndarray, k: int, floor: int, short_share: float = 0.25, width: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the k best of those that score `floor` or more.

        The shortest lists, with up to `short_share` postings for each document in all, are summed
        first. The rest is read in ranges of `width` documents.
        """
        terms = terms[self.highest[terms] > 0]
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        order = np.argsort(sizes, kind="stable")
        short = np.searchsorted(np.cumsum(sizes[order]), short_share * self.count, side="right")
        lists = [self.accumulated(terms[order[:short]])]
        tops = _highest(lists[0][1], k)
        least = max(floor, 1, int(tops[0]) if len(tops) == k else 0)
        lists += [(self.docs[a:b], self.impacts[a:b]) for a, b in zip(self.bounds[terms[order[short:]]].tolist(), self.bounds[terms[order[short:]] + 1].tolist(), strict=True)]
        bounds = np.array([int(lists[0][1].max(initial=0)), *self.highest[terms[order[short:]]]])
        lists = [lists[i] for i in np.argsort(bounds, kind="stable")]
        reach = np.concatenate([[0], np.cumsum(np.sort(bounds))])  # of the first i lists together

        tops, docs, scores = np.empty(0, np.int64), [], []
        for low in range(0, self.count, width):
            first = int(np.searchsorted(reach[1:], least))  # lists before it can't reach `least` on their own
            if first == len(lists):
                break
            sums = np.zeros(width, np.int64)
            for own, impacts in lists[first:]:
                a, b = np.searchsorted(own, (low, low + width))
                sums[own[a:b] - low] += impacts[a:b]
            found = np.flatnonzero(sums)
            score, found = sums[found], found + low
            for i in range(first - 1, -1, -1):
                able = score + reach[i + 1] >= least
                found, score = found[able], score[able]
                own, impacts = lists[i]
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                score = score + np.where(own[at] == found, impacts[at], 0) if len(own) else score
            able = score >= least
            docs.append(found[able])
            scores.append(score[able])
            tops = _highest(np.concatenate([tops, scores[-1]]), k)
            if len(tops) == k:
                least = max(least, int(tops[0]))
        return (np.concatenate(docs), np.concatenate(scores)) if docs else (np.empty(0, np.int64), np.empty(0, np.int64))


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """The k highest values, the least of them first."""
    return np.sort(values)[-k:]


def _statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.hashes) + 2, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                terms, _, _, sizes = queries.counted(block)
                held[:-2] += np.bincount(terms, minlength=len(held) - 2)
                held[-2:] += (sizes > 0).sum(), sizes.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    rows = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # one row for each query term
    held = np.zeros(len(queries.hashes) + 2, np.int64)
    held[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return int(held[-2]), int(held[-1]), held[:-2]


def _search(docs: DataFrame, queries: Queries, k: int, postings_at_once: int, schema: str) -> DataFrame:
    documents, length, held = _statistics(docs.select("text"), queries)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.ids), k), np.int64)  # each query's k highest scores so far, the least first
        parts: list[tuple[np.ndarray, ...]] = []
        ids: list[pa.Array] = []
        count = waiting = 0

        def results() -> pa.RecordBatch:
            nonlocal parts, ids, count, waiting
            term, doc, impact = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(term, kind="stable")  # documents stay ascending
            segment = Segment(np.searchsorted(term[order], np.arange(len(weights) + 1)), doc[order], impact[order], count)
            keys = pa.concat_arrays(ids)
            place = np.empty(count, np.int64)
            place[pc.array_sort_indices(keys, null_placement="at_start").to_numpy()] = np.arange(count)
            out = [(np.empty(0, np.int64),) * 3]
            for q in range(len(queries.ids)):
                found, scores = segment.best(queries.terms[queries.bounds[q] : queries.bounds[q + 1]], k, int(best[q, 0]))
                top = np.lexsort((place[found], -scores))[:k]
                out.append((np.full(len(top), q), found[top], scores[top]))
                best[q] = _highest(np.concatenate([best[q], scores[top]]), k)
            query, found, scores = (np.concatenate(x) for x in zip(*out, strict=True))
            parts, ids, count, waiting = [], [], 0, 0
            return pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query)), keys.take(pa.array(found)), pa.array(scores)], names=["item_id", "doc_id", "score"])

        for batch in batches:
            for block in text_blocks(batch.column(1)):
                term, text, times, sizes = queries.counted(block)
                norm = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes * documents // max(1, length)
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[text]))
                parts.append((term, count + text, impact))
                ids.append(batch.column(0).slice(block.first_row, len(block)))
                count, waiting = count + len(block), waiting + len(term)
                if waiting >= postings_at_once:
                    yield results()
        if parts:
            yield results()

    return docs.mapInArrow(search, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 50_000, postings_at_once: int = 4_000_000) -> DataFrame:
    """The k documents that score highest for each item: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. A term is a run of
    digits, letters and characters outside ASCII, with A-Z as a-z. It weighs the more the fewer documents
    hold it; more occurrences add ever less, and less in longer documents. Items that share an id are one
    item with the terms of all. Items without terms, and those that no document matches, have no rows;
    NULL and empty texts match nothing. Of equal scores the smaller doc_id comes first, NULL before all;
    repeated rows count as documents of their own. Empty tables give no rows. The documents are read
    twice for every `items_at_once` items.
    """
    usable, docs = items.where(F.octet_length("text") > 0).select("item_id", "text"), docs.select("doc_id", "text")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    parts = max(1, -(-usable.count() // items_at_once))
    found = None
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()  # about items_at_once rows
        queries = Queries.of(*(rows[c].combine_chunks() for c in ("item_id", "text")))
        some = _search(docs, queries, k, postings_at_once, schema)
        found = some if found is None else found.union(some)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
