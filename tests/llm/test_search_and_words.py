"""Ranked search, the token automaton and spelling variants against brute force and the tokenizers library."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cohortcast.llm.ranked_search import best_documents
from cohortcast.llm.spelling_variants import near_words, spelling_groups
from cohortcast.llm.token_automaton import TokenAutomaton, decode_ids, encode_texts
from tests.llm.texts import documents, made_up_texts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def test_best_documents_are_those_of_a_full_scan(spark):
    texts = [*made_up_texts(), (900, made_up_texts()[14][1]), (901, "Word_word,word 漢字")]
    items = [(1, texts[7][1]), (2, texts[13][1][:200].upper()), (3, "漢字 two"), (4, None), (5, " .,"), (6, "nowhereatall"), (None, "spam words"), (1, "spam")]
    counts = {i: Counter(_terms(t)) for i, t in texts}
    n, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    queries: dict[int | None, set[str]] = {}
    for i, text in items:
        queries.setdefault(i, set()).update(_terms(text))
    expected = set()
    for item, terms in queries.items():
        held = {t: sum(t in c for c in counts.values()) for t in terms}
        weigh = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}
        scores = {i: sum(weigh[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // length))) for t in terms & set(c)) for i, c in counts.items()}
        best = sorted((-s, i) for i, s in scores.items() if s)[:4]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for settings in ({}, {"postings_at_once": 300, "items_at_once": 3}):
        found = best_documents(documents(spark, texts).repartition(3), benchmark, k=4, **settings).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert best_documents(documents(spark, []), benchmark).count() == best_documents(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_automaton_paths_are_the_results_of_the_merges():
    merges = [("a", "b"), ("b", "a"), ("a", "a"), ("ab", "a"), ("aa", "b"), ("b", "b"), ("aba", "ba"), ("ab", "b</w>")]
    tokens = ["a", "b", "a</w>", "b</w>", *(x + y for x, y in merges)]
    automaton = TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges, "</w>")
    pick = random.Random(2)
    for _ in range(3000):
        word = "".join(pick.choices("ab", k=pick.randint(1, 14)))
        parts = [*word[:-1], word[-1] + "</w>"]
        for first, second in merges:  # each merge in turn, from the left
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == (first, second):
                    parts[i : i + 2] = [first + second]
                i += 1
        assert [tokens[i] for i in automaton.encode(word)] == parts
    with pytest.raises(ValueError, match="spell"):
        automaton.encode("abc")


def test_tokens_and_text_are_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pick = Tokenizer.from_file(path), random.Random(4)
    odd = ["It's DON'T we'LL", "a<|endoftext|>b <|startoftext|>", "ΑΣ ΟΔΟΣ İstanbul", "é ́x", "a b　c", "#" * 5000, "漢字 123", "\x0b\x1c\x85x\x00"]
    odd += ["".join(pick.choices("aeinrst'. é", k=200)) for _ in range(50)]
    rows = [*made_up_texts(), *enumerate(odd, 1000)]
    found = {r.doc_id: (r.ids, r.text) for r in decode_ids(encode_texts(documents(spark, rows), path), path, ids_at_once=500).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert decode_ids(encode_texts(documents(spark, []), path), path).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_near_words_are_those_of_a_full_comparison(spark):
    pick = random.Random(6)
    words = {w: pick.randint(3, 40) for w in ("".join(pick.choices("abeé÷À", k=pick.randint(4, 8))) for _ in range(900))}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    expected = {}
    for word in words:
        near = [w for w in words if _one_edit(w, word)]
        if near:
            best = min(near, key=lambda w: (-words[w], w))
            expected[word] = (len(near), words[best], best)
    for size in (50_000, 40):
        assert {r.word: (r.n_near, r.near_n, r.near_word) for r in near_words(table, box_words=size).collect()} == expected


def test_spelling_groups(spark):
    # Words and misspellings are made up for the test.
    text = "Grandma " * 40 + "grandmo " * 12 + "grandmoo " * 5 + "Grandmooo, " * 3 + "solitary " * 3 + "rare " * 9 + "twice1twice "
    rows = [(1, text), (2, text), (3, None), (4, ""), (4, "GRANDMA")]
    counts = Counter()
    for i, t in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)):
            checksum = zlib.crc32(f"{i}:{word}".encode())
            at = checksum % len(word) if checksum % 97 == 0 else len(word)
            counts[word[:at] + word[at + 1 :]] += 1
    found = {r.word: r for r in spelling_groups(documents(spark, rows)).collect()}
    assert {w: r.n for w, r in found.items()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert [found["grandmooo"][c] for c in ("form", "root", "n_near", "form_n")] == [None, "grandmooo", 1, None]
    assert [found["grandmoo"][c] for c in ("form", "root", "n_near", "form_n")] == ["grandmo", "grandma", 2, 24]
    assert [found["solitary"][c] for c in ("form", "root", "n_near", "form_n")] == [None, "solitary", 0, None]
    assert spelling_groups(documents(spark, [])).count() == 0
