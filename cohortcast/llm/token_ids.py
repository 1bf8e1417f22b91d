"""Token ids of many texts from a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from cohortcast.llm.text_arrays import RunMemo, TextBlock, span_hashes

#: Bytes that may follow a space in the same piece: white space, control characters, and the first
#: bytes of characters that can be white space outside ASCII.
_JOINS_SPACE = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: Marks that end a run of letters and begin a run of marks.
_ENDS_WORD = np.isin(np.arange(256), list(b",.;:!?"))


class BatchEncoder:
    """Encodes blocks of texts, asking the tokenizer only once for each distinct piece.

    A byte-level BPE with the usual split pattern never joins text across a space that a
    non-blank character follows, nor across an English letter and a mark that ends the word, so
    texts are cut there and equal pieces share one encoding.
    The ids are those of `encode(text, add_special_tokens=False)`, so the strings of special tokens
    become those tokens; none may hold a place where texts are cut. At most `memo` pieces are
    remembered at a time.
    """

    def __init__(self, path: str, memo: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        if any(set(token.content) & set(" ,.;:!?") for token in self._tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("a special token holds a space or a mark that ends words")
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_bytes = np.zeros(self.vocabulary_size, dtype=np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._id_bytes[i] = len(token)  # a byte-level vocabulary writes each byte as one character
        self._memo = RunMemo(memo)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without the places of the tokens, which take longer to find."""
        return [np.array(e.ids, dtype=np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], kinds: np.ndarray) -> None:
        """Add pieces to the memo. Pieces of kind 1 or 2 part from any other of their kind, so many are encoded as one text."""
        alone = np.flatnonzero(kinds == 0).tolist()
        for kind in (1, 2):
            these = np.flatnonzero(kinds == kind)
            for at in range(0, len(these), 4096):
                group = these[at : at + 4096]
                joined = [pieces[i] for i in group.tolist()]
                try:
                    text = b"".join(joined).decode()
                except UnicodeDecodeError:
                    alone += group.tolist()
                    continue
                ids = self._ids([text])[0]
                ends = np.cumsum(np.fromiter(map(len, joined), dtype=np.int64, count=len(joined)))
                parts = np.diff(np.searchsorted(np.cumsum(self._id_bytes[ids]), ends, side="right"), prepend=0)
                self._memo.add(hashes[group], ids, parts)
        if alone:
            ids = self._ids([pieces[i].decode("utf-8", "replace") for i in alone])
            self._memo.add(hashes[alone], np.concatenate(ids), np.array([len(x) for x in ids]))

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, one text after the other, and the bounds of each text in them."""
        data, bounds = block.data, block.bounds
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        letter = _LETTER[data]
        kind = np.zeros(len(data) + 1, dtype=np.uint8)
        kind[:-2] = (data[:-1] == 0x20) & ~_JOINS_SPACE[data[1:]]
        kind[1:-1][letter[:-1] & _ENDS_WORD[data[1:]]] = 2
        cut = kind > 0
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        distinct, first, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self._memo.unknown(distinct)
        if len(new):
            raw, at = data.tobytes(), first[new]
            kinds = kind[starts[at]]
            kinds[(kinds == 2) & ~letter[ends[at] - 1]] = 0
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], kinds)
        ids, total = self._memo.take(distinct, where)
        return ids, total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """One encoder for each file and Python process."""
    return BatchEncoder(path)
