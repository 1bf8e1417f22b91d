"""Packing and token files against the tokenizer, document by document."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from cohortcast.llm.packing import balanced_windows, pack_documents
from cohortcast.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.texts import documents, made_up_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: With the string of a special token, which the tokenizer turns into that token.
TEXTS = [*made_up_texts(), (900, "One.<|endoftext|> Two <|endoftext|>,<|endoftext|>three <|endoftext |>")]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS}


def test_windows_are_nearly_equal():
    windows = balanced_windows([7, 6, 5, 4, 3, 3, 2], 3)
    assert sorted(i for w in windows for i in w) == list(range(7))
    assert sorted(sum([7, 6, 5, 4, 3, 3, 2][i] for i in w) for w in windows) == [10, 10, 10]


def test_every_id_is_packed_once(spark, expected):
    pieces = pack_documents(documents(spark, TEXTS).repartition(2), PATH, sequence_length=256, windows_at_once=4).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        found[p.doc_id][p.start] = ids
        sequences[p.sequence_id].append((p.offset, len(ids)))
        assert p.doc_tokens == len(expected[p.doc_id]) + 1
    for i, ids in expected.items():
        assert [x for _, part in sorted(found[i].items()) for x in part] == [*ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert 256 * len(sequences) - sum(len(x) + 1 for x in expected.values()) < 2 * 256
    assert pack_documents(documents(spark, []), PATH).count() == 0


def test_token_files_round_trip(spark, scratch, expected):
    write_token_files(documents(spark, TEXTS), f"{scratch}/tokens", PATH)
    start = 0
    for row in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*expected[row.doc_id], 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    name = next(f for f in sorted(os.listdir(f"{scratch}/tokens")) if f.endswith(".tokens"))
    with fs.LocalFileSystem().open_input_file(f"{scratch}/tokens/{name}") as file:
        tokens = TokenFile(file)
        assert tokens.ids(len(tokens) - 1).tolist() == [*expected[tokens.keys[-1].as_py()], 2]


def test_token_files_with_text_ids(spark, scratch):
    docs = spark.createDataFrame([("b", "two"), ("a", "one"), (None, None)], "doc_id string, text string")
    write_token_files(docs, f"{scratch}/tokens", PATH)
    assert [r.doc_id for r in read_token_files(spark, f"{scratch}/tokens", "string").orderBy("start").collect()] == [None, "a", "b"]
