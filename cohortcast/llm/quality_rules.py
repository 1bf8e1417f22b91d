"""Interpretable quality rules learned from text statistics.

`text_statistics` measures every document in one pass. `learn_rejections` finds an ordered list of
threshold conjunctions that describe documents labelled as bad, by sequential covering: a rule is
grown condition by condition, pruned on rows it was not grown from, and the rows it covers are set
aside before the next. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labelled import training_rows
from cohortcast.llm.text_arrays import mix, per_text, shingle_hashes, span_hashes, text_blocks, word_spans

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_MARK = np.isin(np.arange(256), list(b"!?"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct_words")

#: What rules may compare with a threshold, as SQL over the counts.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


def repeats(keys: np.ndarray, texts: np.ndarray, first_too: bool) -> np.ndarray:
    """Whether each key occurs elsewhere in its text; the first occurrence counts if first_too."""
    if not len(keys):
        return np.zeros(0, dtype=bool)
    own = mix(keys ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    if first_too:
        found[order[:-1][same]] = True
    return found


def block_statistics(block) -> dict[str, np.ndarray]:
    data, count = block.data, len(block)
    starts, ends, texts = word_spans(block)
    words = span_hashes(data, starts, ends)
    code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    of_bytes = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.bounds])

    windows = shingle_hashes(words, 3)
    inside = np.flatnonzero(texts[2:] == texts[: len(windows)]) if len(windows) else np.zeros(0, np.int64)
    again = inside[repeats(windows[inside], texts[inside], first_too=True)]
    repeated = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeated[again + k] = True

    feeds = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([block.bounds[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.concatenate([line_starts[1:], [len(data)]]), len(data))
    line_ends -= (line_ends > line_starts) & (data[line_ends - 1] == 0x0A) if len(line_starts) else 0
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_texts = block.texts_of(line_starts)
    lines = span_hashes(data, line_starts, line_ends)
    return {
        "n_words": np.bincount(texts, minlength=count),
        "word_chars": per_text(code_points[ends] - code_points[starts], texts, count),
        "n_symbols": of_bytes(_SYMBOL[data]),
        "n_dup_lines": per_text(repeats(lines, line_texts, first_too=False), line_texts, count),
        "n_repeat_words": per_text(repeated, texts, count),
        "n_lines": np.bincount(line_texts, minlength=count),
        "n_upper": of_bytes(_UPPER[data]),
        "n_marks": of_bytes(_MARK[data]),
        "n_distinct_words": per_text(~repeats(words, texts, first_too=False), texts, count),
    }


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that describe every text: doc_id and the columns in COUNTS.

    Words are runs of anything but ASCII white space. n_dup_lines are lines with a word that equal an
    earlier line; n_repeat_words are words in runs of three that occur twice or more in the text.
    NULL and empty texts have zeros; repeated rows give repeated rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = block_statistics(block)
                ids = batch.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c], pa.int64()) for c in COUNTS)], names=["doc_id", *COUNTS])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(measure, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    """A feature that is at most, or at least, a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: dict):
        """For columns as for arrays."""
        return (operator.ge if self.at_least else operator.le)(values[self.feature], self.threshold)


def _all_hold(rule: list[Condition], values: dict[str, np.ndarray], count: int) -> np.ndarray:
    covered = np.ones(count, dtype=bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int, thresholds: int) -> list[Condition]:
    """Add the condition with the largest information gain until no good row is covered."""
    rule, covered = [], np.ones(len(bad), dtype=bool)
    while len(rule) < most and (~bad & covered).any():
        p0, n0 = (bad & covered).sum(), covered.sum()
        best = (0.0, None)
        for name, v in values.items():
            for t in np.unique(np.quantile(v[covered & bad], np.linspace(0, 1, thresholds))):
                for at_least in (True, False):
                    c = Condition(name, at_least, float(t))
                    now = covered & c.holds(values)
                    p, n = (bad & now).sum(), now.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0
                    best = max(best, (gain, c), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(values)
    return rule


def learn_rejections(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_conditions: int = 4, thresholds: int = 24, seed: int = 0) -> list[list[Condition]]:
    """An ordered list of rules that cover bad rows, each right for `precision` of what it covers.

    The bad rows of a rule that isn't are set aside, and learning goes on with the others until fewer
    than five are left.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    random = np.random.default_rng(seed)
    while (bad & left).sum() >= 5:
        growing = left & (random.random(len(bad)) < 2 / 3)
        if not (bad & growing).any():
            continue
        rule = _grow({k: v[growing] for k, v in values.items()}, bad[growing], most_conditions, thresholds)
        pruning = left & ~growing

        def worth(part: list[Condition]) -> float:
            covered = _all_hold(part, values, len(bad)) & pruning
            good = (covered & ~bad).sum()
            return ((covered & bad).sum() - good) / max(1, covered.sum())

        if rule:
            rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)  # the shortest of the best
        covered = _all_hold(rule, values, len(bad)) & left
        if rule and (covered & bad).sum() >= precision * covered.sum() > 0:
            rules.append(rule)
            left &= ~covered
        else:
            left &= ~(covered & bad)
    return rules


def rejected(rules: list[list[Condition]]) -> F.Column:
    """Number of the first rule that a row meets, or NULL, as one conditional expression."""
    if not rules:
        return F.lit(None).cast("int")
    chain, values = F, {name: F.expr(sql) for name, sql in FEATURES.items()}
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.holds(values)
        chain = chain.when(holds, number)
    return chain


def apply_quality_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000, precision: float = 0.9) -> DataFrame:
    """Statistics of every document, base_failed, rule (the learned rule that rejects it) and kept.

    A document fails the base test with fewer than 50 words or when more than half of them are in
    repeated runs. Others are kept unless a learned rule rejects them. Rules are learned from at most
    `most_labelled` labelled rows that pass the base test; with no such rows nothing is rejected.
    """
    stats = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    stats = stats.checkpoint()
    known = stats.where(~F.col("base_failed")).join(training_rows(labels, "quality", most_labelled), "doc_id")
    rows = known.select("label", *(F.expr(sql).alias(name) for name, sql in FEATURES.items())).toArrow()  # bounded by most_labelled
    rules = learn_rejections({k: rows[k].to_numpy().astype(float) for k in FEATURES}, rows["label"].to_numpy() == 0, precision)
    return stats.withColumn("rule", rejected(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
