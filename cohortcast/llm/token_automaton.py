"""Byte-pair encoding as an automaton over tokens.

A list of merges says how a word is cut into tokens only by way of a procedure. `TokenAutomaton`
turns it into a deterministic automaton whose paths are exactly the results: its arcs bear tokens,
and the arcs along the path that spells a word are the word's encoding. It starts as one state in
which every single symbol may follow any other. Each merge (a, b) then adds a gadget: a new state
for what follows a, which is a copy of the old one without b, and, wherever a may stand, an arc for
the merged token to where b led.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortcast.llm.text_arrays import RunMemo, TextBlock, span_hashes, text_blocks, word_spans


class TokenAutomaton:
    """The automaton of a vocabulary (token to id) and its merges, in order.

    State 0 is the start; merge number k makes state k. A state is stored as what tells it from the
    state it was copied from, so the automaton takes a few numbers for each merge. Arcs that were
    looked up once are kept in a table. A merge must come after those that make its parts, and no two
    may make the same token.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = "", most_arcs: int = 500_000):
        size = max(vocabulary.values(), default=-1) + 1
        self._made = [0] * size  # number of the merge that made a token; 0 for a single symbol
        self._head = [-1] * size  # first part of a merged token
        self._after = [0] * size  # the state to which a token's arcs lead now
        self._before_merges = [0] * size  # and that to which they led at first
        self._states: list[list[int]] = [[] for _ in range(size)]  # made for what follows a token
        self._follows = [-1] * (len(merges) + 1)  # the token that each state was made for
        self._barred: dict[int, int] = {}  # merge number of a pair of tokens
        self._table: dict[int, bool] = {}
        self._size, self._most_arcs, self.word_end = size, most_arcs, word_end
        known = {token: i for token, i in vocabulary.items() if len(token.removesuffix(word_end)) <= 1}
        for number, (first, second) in enumerate(merges, 1):
            whole = first + second
            if whole in known:
                raise ValueError(f"two merges make the token {whole!r}")
            if first not in known or second not in known:
                continue  # no text yields one of the parts
            a, b, merged = known[first], known[second], vocabulary[whole]
            if self.may_follow(self._after[a], b):
                known[whole] = merged
            self._made[merged], self._head[merged] = number, a
            self._after[merged] = self._before_merges[merged] = self._after[b]
            self._after[a] = number
            self._follows[number] = a
            self._states[a].append(number)
            self._barred[a * size + b] = number
        self._tokens = known
        self._longest = max((len(t.removesuffix(word_end)) for t in known), default=0)

    def _has_arc(self, state: int, token: int) -> bool:
        made, size = self._made, self._size
        while state:
            if made[token] >= state:  # the arc was added wherever the token's first part could stand
                token = self._head[token]
                continue
            before = self._follows[state]
            if self._barred.get(before * size + token, state + 1) <= state:
                return False
            # The token is older than the state, so the arc was copied: back to when one of the two was new.
            older = bisect_right(self._states[before], made[token])
            state = self._states[before][older - 1] if older else self._before_merges[before]
        return True

    def may_follow(self, state: int, token: int) -> bool:
        """Whether an arc with this token leaves the state."""
        key = state * self._size + token
        found = self._table.get(key)
        if found is None:
            if len(self._table) >= self._most_arcs:
                self._table.clear()
            found = self._table[key] = self._has_arc(state, token)
        return found

    def encode(self, word: str) -> list[int]:
        """The tokens along the path that spells the word, longer ones tried first.

        Only one path leads to each place in the word, so no place is tried twice. All symbols of the word
        must be in the vocabulary.
        """
        tokens, end, longest = self._tokens, len(word), self._longest
        path, begins, begin, state, most = [], [], 0, 0, longest
        while begin < end:
            for stop in range(min(end, begin + most), begin, -1):
                token = tokens.get(word[begin:stop] if stop < end else word[begin:] + self.word_end)
                if token is not None and self.may_follow(state, token):
                    path.append(token)
                    begins.append(begin)
                    begin, state, most = stop, self._after[token], longest
                    break
            else:  # no way on from here: take the last token back and try a shorter one
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word[:100]!r}")
                path.pop()
                stop, begin = begin, begins.pop()
                state, most = self._after[path[-1]] if path else 0, stop - begin - 1
        return path


class AutomatonEncoder:
    """Encodes with a file of the tokenizers library, as a rule each different word once.

    The library's own normaliser and splitter prepare the text; they must not join text across ASCII
    white space. The strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str, chunks: int = 500_000, words: int = 200_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self._added, self._any_added = added, re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")" if added else r"(?!)()")
        self._words: dict[str, list[int]] = {}
        self._memo, self._most = RunMemo(chunks), words

    def _encoded(self, word: str) -> list[int]:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= self._most:
                self._words.clear()
            ids = self._words[word] = self._automaton.encode(word)
        return ids

    def _with_added(self, chunk: str) -> list[int]:
        ids = []
        for part in filter(None, self._any_added.split(chunk)):
            ids += [self._added[part]] if part in self._added else [i for word, _ in self._split(self._normalise(part)) for i in self._encoded(word)]
        return ids

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Split the chunks as one text, with a space between any two; those with special tokens alone."""
        if self._any_added.search(" ".join(chunks)):
            ids = [self._with_added(chunk) for chunk in chunks]
            owners = np.arange(len(chunks))
        else:
            parts = list(map(self._normalise, chunks))
            words = self._split(" ".join(parts))
            ids = [self._encoded(word) for word, _ in words]
            ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
            owners = np.searchsorted(ends, np.fromiter((span[0] for _, span in words), np.int64, len(words)), side="right")
        lengths = np.bincount(owners, np.fromiter(map(len, ids), np.int64, len(ids)), len(chunks)).astype(np.int64)
        self._memo.add(keys, np.fromiter(chain.from_iterable(ids), np.uint32), lengths)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, one text after the other, and the bounds of each text in them."""
        starts, ends, texts = word_spans(block)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        keys, first, where = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        new, raw = self._memo.unknown(keys), block.data.tobytes()
        for low in range(0, len(new), 2_000):
            some = new[low : low + 2_000]
            at = first[some]
            self._learn(keys[some], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        ids, bounds = self._memo.take(keys, where)
        return ids, bounds[np.searchsorted(texts, np.arange(len(block) + 1))]


@lru_cache(maxsize=2)
def automaton_encoder(path: str) -> AutomatonEncoder:
    """One encoder for each file and Python process."""
    return AutomatonEncoder(path)


@lru_cache(maxsize=2)
def token_labels(path: str) -> pa.Array:
    """The string of every id, in the order of ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    labels = {i: token for token, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return pa.array([labels.get(i, "") for i in range(max(labels) + 1)], pa.string())


def joined_labels(ids: np.ndarray, bounds: np.ndarray, labels: pa.Array) -> pa.Array:
    """The labels of each run of ids with a space between any two."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), labels.take(pa.array(ids))), " ")


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids, the tokens of every whole text as the tokenizers library gives them.

    NULL and empty texts have no ids; repeated rows are encoded alike, an empty table gives no rows, and
    other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = automaton_encoder(tokenizer_path)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_at_once: int = 250_000) -> DataFrame:
    """doc_id, ids and text, the tokens' own strings with a space between any two.

    That is what the tokenizers library gives for a file without a decoder. NULL and empty ids give the
    empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = token_labels(tokenizer_path)
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            bounds, ids = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), batch.column(1).flatten().to_numpy()
            row = 0
            while row < len(lengths):
                end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + ids_at_once, side="right")) - 1)
                text = joined_labels(ids[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], labels)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), text], names=["doc_id", "ids", "text"])
                row = end

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
