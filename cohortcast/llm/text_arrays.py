"""Vectorised work on the bytes of many texts at once.

Arrow hands a batch of strings to Python as one byte buffer and an array of offsets. The
functions here find words, lines or other spans in that buffer and hash them without a Python
loop over characters. A batch is handled in blocks of about `BLOCK_BYTES` and at most `BLOCK_ROWS`
texts, so memory depends on the block and the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 250_000
BLOCK_ROWS = 2_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random odd number for each byte value.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


@dataclass(frozen=True)
class TextBlock:
    """Consecutive rows of a batch: text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks. NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(column))
        yield TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_block_powers = lru_cache(maxsize=2)(_powers)


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers; those that only a very long text needs are not kept."""
    return _block_powers(base, BLOCK_BYTES + 1)[:n] if n <= BLOCK_BYTES + 1 else _powers(base, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end], equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def word_spans(block: TextBlock, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every maximal run of bytes other than ASCII white space."""
    data = block.data if data is None else data
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.bounds] = True
    starts = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
    ends = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
    return starts, ends, block.texts_of(starts)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive word hashes; one shorter by n - 1 than the input."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[k : k + count])
    return out


def per_text(values: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """Sum of values for each text, as long."""
    return np.bincount(texts, weights=values, minlength=count).astype(np.int64)


def runs(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class RunMemo:
    """Remembers a run of values for each 64-bit key, for at most `most` keys at a time.

    Keys are kept as a sorted array: a Python process that is used again keeps its memo, and a dict of
    as many keys takes several times the memory.
    """

    def __init__(self, most: int):
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._keys, self._rows = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
        self._added: list[np.ndarray] = []  # keys of the last rows, not sorted in yet
        self._count = 0
        self._values = np.empty(1 << 16, dtype=np.uint32)
        self._starts = np.zeros(1 << 16, dtype=np.int64)

    def _sort_in(self) -> None:
        if self._added:
            keys = np.concatenate(self._added)
            order = np.argsort(keys)
            places = np.searchsorted(self._keys, keys[order])
            self._rows = np.insert(self._rows, places, order + len(self._keys))
            self._keys = np.insert(self._keys, places, keys[order])
            self._added = []

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys that have to be added before all can be taken."""
        if self._count + len(keys) > self._most:
            self._forget()
        self._sort_in()
        if not self._count:
            return np.arange(len(keys))
        places = np.minimum(np.searchsorted(self._keys, keys), self._count - 1)
        return np.flatnonzero(self._keys[places] != keys)

    def add(self, keys: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append runs of the given lengths, which follow each other in `values`; the keys are unknown so far."""
        first, end = self._count, int(self._starts[self._count])
        while end + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.empty_like(self._values)])
        while first + len(keys) >= len(self._starts):
            self._starts = np.concatenate([self._starts, np.empty_like(self._starts)])
        self._values[end : end + len(values)] = values
        self._starts[first + 1 : first + 1 + len(keys)] = end + np.cumsum(lengths)
        self._added.append(keys)
        self._count += len(keys)

    def take(self, keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of keys[order], one after the other, and the bounds of each in them."""
        self._sort_in()
        rows = self._rows[np.searchsorted(self._keys, keys)][order]
        lengths = self._starts[rows + 1] - self._starts[rows]
        return self._values[runs(lengths, self._starts[rows])], np.concatenate([[0], np.cumsum(lengths)])
