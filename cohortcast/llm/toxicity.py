"""Toxic passages and a calibrated toxicity score for whole texts.

Every word has a log-odds weight learned from labelled documents, with a Dirichlet prior taken from
the words that begin alike, so rare and new forms lean on their relatives. A linear scan finds the
maximal scoring segments of a text (Ruzzo and Tompa), so several words that each tell a little can
make a toxic passage. How surprising a segment is in a clean text of that length follows from the
extreme-value law of such scores; the surprise of all segments together gives the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labelled import held_out, training_rows
from cohortcast.llm.text_arrays import LOWER_ASCII, TextBlock, span_hashes, text_blocks, word_spans

STEM_BYTES = 5
#: Letters, digits and all bytes outside ASCII stay; anything else parts words.
_FOLDED = np.where(np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]), LOWER_ASCII, 0x20).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of all known words and beginnings of words (sorted hashes), and the calibration."""

    words: np.ndarray
    word_weights: np.ndarray
    stems: np.ndarray
    stem_weights: np.ndarray
    length_cost: float  # of each word in a passage
    rate: float = 1e-3  # the highest segment of n clean words reaches s with 1 - exp(-rate * n * exp(-decay * s))
    decay: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0


def _hashed_words(block: TextBlock) -> tuple[np.ndarray, ...]:
    data = _FOLDED[block.data]
    starts, ends, texts = word_spans(block, data)
    return starts, ends, texts, span_hashes(data, starts, ends), span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))


def _weights(hashes: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each hash, or NaN."""
    if not len(known):
        return np.full(len(hashes), np.nan)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, weights[at], np.nan)


def maximal_segments(weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence of weights."""
    segments: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total = 0.0
    for position, weight in enumerate(weights):
        if weight > 0:
            new = (position, position, total, total + weight)
            while True:
                j = len(segments) - 1
                while j >= 0 and segments[j][2] >= new[2]:
                    j -= 1
                if j < 0 or segments[j][3] >= new[3]:
                    break
                new = (segments[j][0], new[1], segments[j][2], new[3])
                del segments[j:]
            segments.append(new)
        total += weight
    return [(a, b, after - before) for a, b, before, after in segments]


def highest_segments(weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The score of the best segment of each text, whose words begin at first[i]; 0 without any."""
    lengths = np.diff(first)
    apart = np.repeat(np.arange(len(lengths)) * (np.abs(weights).sum() + 1), lengths)  # no text sees the one before
    sums = np.cumsum(weights)
    rise = sums - apart - np.minimum.accumulate(sums - weights - apart)
    best = np.zeros(len(lengths))
    filled = np.flatnonzero(lengths)
    if len(filled):
        best[filled] = np.maximum(np.maximum.reduceat(rise, first[filled]), 0)
    return best


def surprise(scores: np.ndarray, words: np.ndarray | int, model: ToxicityModel) -> np.ndarray:
    """-log P(a clean text of so many words has a segment that scores as high)."""
    return -np.log(-np.expm1(-model.rate * words * np.exp(-model.decay * scores)) + 1e-300)


def scan_block(block: TextBlock, model: ToxicityModel, significant: float = 3.0) -> tuple[np.ndarray, list[list[dict]]]:
    """Of each text: its surprise, and its toxic passages (in code points).

    Passages are the segments with a surprise of `significant` or more; if there are several, theirs add up.
    """
    starts, ends, texts, words, stems = _hashed_words(block)
    found = _weights(words, model.words, model.word_weights)
    found = np.where(np.isnan(found), np.nan_to_num(_weights(stems, model.stems, model.stem_weights)), found) - model.length_cost
    counts = np.bincount(texts, minlength=len(block))
    first = np.concatenate([[0], np.cumsum(counts)])
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    surprises, passages = surprise(highest_segments(found, first), counts, model), [[] for _ in range(len(block))]
    surprises[counts == 0] = 0
    for text in np.flatnonzero(surprises >= significant).tolist():
        segments = maximal_segments(found[first[text] : first[text + 1]].tolist())
        each = surprise(np.array([s for _, _, s in segments]), int(counts[text]), model)
        surprises[text] = each[each >= significant].sum()
        zero = characters[block.bounds[text]]
        passages[text] = [{"start": int(characters[starts[first[text] + a]] - zero), "end": int(characters[ends[first[text] + b]] - zero), "score": s} for (a, b, s), x in zip(segments, each, strict=True) if x >= significant]
    return surprises, passages


def _word_counts(known: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word occurs: word, stem, toxic, clean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                _, _, texts, words, stems = _hashed_words(block)
                once = np.unique(np.rec.fromarrays([words, texts, stems]))
                toxic = labels[block.first_row + once["f1"]] == 1
                kinds, at = np.unique(once["f0"], return_inverse=True)
                stem = np.zeros(len(kinds), np.uint64)
                stem[at] = once["f2"]
                n = np.bincount(at, weights=toxic, minlength=len(kinds)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(stem.view(np.int64)), pa.array(n), pa.array(np.bincount(at, minlength=len(kinds)) - n)], names=["word", "stem", "toxic", "clean"])

    parts = known.select("label", "text").mapInArrow(count, "word long, stem long, toxic long, clean long")
    return parts.groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _sorted(rows: pa.Table, key: str, columns: list[str]) -> tuple[np.ndarray, ...]:
    hashes = rows[key].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], *(rows[c].to_numpy()[order] for c in columns)


def fit_extremes(scores: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Rate and decay of the extreme-value law that makes the clean texts' highest segments likeliest."""
    best = (-np.inf, 1e-3, 1.0)
    for decay in np.geomspace(0.1, 5, 60):
        tails = words * np.exp(-decay * scores)
        rate = len(scores) / tails.sum()
        best = max(best, (float(np.log(rate * decay * tails).sum() - rate * tails.sum()), float(rate), float(decay)))
    return best[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, strength: float = 10.0, length_cost: float = 0.8) -> ToxicityModel:
    """Learn from at most `most_labelled` documents, equal texts once.

    Every word of theirs gets its smoothed log-odds, the prior counting as `strength` documents. To
    calibrate the scores, each document is scanned as if its words had not been counted in it.
    """
    chosen = F.broadcast(training_rows(labels, "toxic", most_labelled))  # bounded by most_labelled
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").dropDuplicates(["text", "label"]).select("label", "text").checkpoint()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    nothing = np.empty(0, np.uint64), np.empty(0)
    if len(sizes) < 2:
        return ToxicityModel(*nothing, *nothing, length_cost, intercept=4.0 if sizes.get(1) else -4.0)
    base = sizes[1] / sum(sizes.values())
    even = float(np.log(base / (1 - base)))
    counts = _word_counts(known).checkpoint()
    sums = counts.groupBy("stem").agg(F.sum("toxic").alias("stem_toxic"), F.sum("clean").alias("stem_clean"))
    share = (F.col("stem_toxic") + strength * base) / (F.col("stem_toxic") + F.col("stem_clean") + strength)
    stems = sums.select("stem", share.alias("share"))
    smoothed = counts.join(stems, "stem").select("word", (F.col("toxic") + strength * F.col("share")).alias("toxic"), (F.col("clean") + strength * (1 - F.col("share"))).alias("clean"))
    words, toxic, clean = _sorted(smoothed.toArrow(), "word", ["toxic", "clean"])  # the words of most_labelled documents
    stem_hashes, shares = _sorted(stems.toArrow(), "stem", ["share"])
    model = ToxicityModel(words, np.log(toxic / clean) - even, stem_hashes, np.log(shares / (1 - shares)) - even, length_cost)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                _, _, texts, hashes, _ = _hashed_words(block)
                at, own = np.searchsorted(words, hashes), labels[block.first_row + texts]
                without = np.log((toxic[at] - own) / (clean[at] - 1 + own)) - even - length_cost
                n = np.bincount(texts, minlength=len(block))
                best = highest_segments(without, np.concatenate([[0], np.cumsum(n)]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.array(best), pa.array(n)], names=["label", "best", "words"])

    seen = known.mapInArrow(measure, "label int, best double, words long").toArrow()  # one row for each labelled document
    label, best, n = (seen[c].to_numpy() for c in ("label", "best", "words"))
    usable = (label == 0) & (n > 0)
    rate, decay = fit_extremes(best[usable], n[usable]) if usable.any() else (model.rate, model.decay)
    model = replace(model, rate=rate, decay=decay)
    slope, intercept = fit_logistic(np.where(n > 0, np.minimum(surprise(best, n, model), 50), 0), label.astype(float))
    return replace(model, slope=slope, intercept=intercept)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x), by damped Newton steps."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - ridge * beta)
        beta += step * min(1.0, 2 / (np.abs(step).max() + 1e-9))
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted and passages (start, end in code points, score).

    NULL and empty texts have no passages and the lowest score; repeated rows are scored alike; other
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                x, passages = scan_block(block, model)
                p = 1 / (1 + np.exp(-np.clip(model.slope * np.minimum(x, 50) + model.intercept, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.array(p), pa.array(passages, kind)], names=["doc_id", "score", "passages"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, passages array<struct<start:long,end:long,score:double>>")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
