"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector, derived from its hash, and adds up
the index vectors of a word's neighbours over the whole corpus; words in like contexts get like
vectors. Words share a fixed number of rows by their hash. A document is the mean of its words'
vectors and of the products of neighbouring ones, and a network with one hidden layer, written in
numpy and calibrated by a temperature, turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labelled import held_out, training_rows
from cohortcast.llm.text_arrays import TextBlock, span_hashes, text_blocks, word_spans

ROW_BITS, DIMENSIONS, REACH = 14, 32, 2


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def neighbour_sums(block: TextBlock) -> np.ndarray:
    """Sum of the index vectors around each row's words: two signed ones for each neighbour."""
    starts, ends, texts = word_spans(block)
    words = span_hashes(block.data, starts, ends)
    rows, cells = _rows(words) * DIMENSIONS, np.zeros((1 << ROW_BITS) * DIMENSIONS)
    for shift in (0, 8):
        place = (words >> np.uint64(shift)).astype(np.int64) & (DIMENSIONS - 1)
        sign = ((words >> np.uint64(shift + 7)) & np.uint64(1)).astype(np.float64) * 2 - 1
        for distance in range(1, REACH + 1):
            near = np.flatnonzero(texts[distance:] == texts[: max(0, len(texts) - distance)])
            for word, other in ((near, near + distance), (near + distance, near)):
                cells += np.bincount(rows[word] + place[other], weights=sign[other], minlength=len(cells))
    return cells.astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each of the 2 ** ROW_BITS rows, from the contexts of all words of all texts."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << ROW_BITS) * DIMENSIONS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += neighbour_sums(block)
        table = total.reshape(-1, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(DIMENSIONS))], names=["row", *names])

    parts = docs.select("text").mapInArrow(gather, "row long, " + ", ".join(f"{n} long" for n in names))
    rows = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()  # at most 2 ** ROW_BITS rows
    vectors = np.zeros((1 << ROW_BITS, DIMENSIONS), dtype=np.float32)
    vectors[rows["row"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text; zeros for a text without words."""
    starts, ends, texts = word_spans(block)
    found = vectors[_rows(span_hashes(block.data, starts, ends))]
    counts = np.bincount(texts, minlength=len(block))
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    pairs = np.zeros_like(found)
    pairs[:-1] = found[:-1] * found[1:]
    pairs[np.concatenate([first[1:], [len(found)]])[counts > 0] - 1] = 0  # the last word has no successor
    out = np.zeros((len(block), 2 * DIMENSIONS + 1), dtype=np.float32)
    if len(found):
        some = np.flatnonzero(counts)
        n = counts[some, None]
        out[some, :DIMENSIONS] = np.add.reduceat(found, first[some]) / n
        out[some, DIMENSIONS:-1] = np.add.reduceat(pairs, first[some]) / n
        out[some, -1] = np.log1p(counts[some]) / 10
    return out


@dataclass(frozen=True)
class Network:
    """Standardised input, one hidden layer of tanh units, and a temperature for the output."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.hidden + self.hidden_bias) @ self.output + self.output_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60, rate: float = 0.005, decay: float = 1e-4, seed: int = 0) -> Network:
    """Train on four fifths of the rows by Adam and set the temperature on the others."""
    random = np.random.default_rng(seed)
    if len(x) == 0 or y.min() == y.max():  # nothing to tell apart
        constant = 4.0 if len(x) == 0 or y[0] == 1 else -4.0
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), constant)
    test = random.random(len(x)) < 0.2
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-4
    inputs, wanted = (x[~test] - mean) / spread, y[~test]
    weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], units)), np.zeros(units), random.normal(0, 1 / np.sqrt(units), units), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(inputs))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            h = np.tanh(inputs[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - wanted[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - h * h)
            slopes = [inputs[rows].T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + decay * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    plain = Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]))
    if not test.any():
        return plain
    logits, signs = plain.logits(x[test]), 2 * y[test] - 1
    temperature = min(np.geomspace(0.5, 10, 40), key=lambda t: np.logaddexp(0, -signs * logits / t).mean())
    return Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), float(temperature))


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better), predicted and text_key for every document.

    Word vectors come from all texts; the network learns from at most `most_labelled` labelled
    documents. NULL and empty texts are scored from zero vectors; repeated rows are scored alike; other
    columns are ignored. text_key, the text's xxhash64, tells texts with equal ids apart. Without labels of both kinds every document gets the same score.
    """
    vectors = word_vectors(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = pa.array([r.tobytes() for r in pooled(block, vectors)], pa.binary())
                own = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([own.column(0), rows, own.column(2)], names=["doc_id", "features", "text_key"])

    features = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(pool, f"doc_id {id_type}, features binary, text_key long").checkpoint()
    chosen = F.broadcast(training_rows(labels, "quality", most_labelled))  # bounded by most_labelled
    known = features.join(chosen, "doc_id").select("features", "label").toArrow()
    as_array = lambda values: np.frombuffer(b"".join(values), dtype=np.float32).reshape(-1, 2 * DIMENSIONS + 1).astype(np.float64)
    network = fit_network(as_array(known["features"].to_pylist()), known["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probability(as_array(batch.column(1).to_pylist()))), batch.column(2)], names=["doc_id", "score", "text_key"])

    scored = features.mapInArrow(score, f"doc_id {id_type}, score double, text_key long")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "text_key")
