"""Repeated strings, similar documents and benchmark leaks against brute force."""

import random
import re
from collections import Counter

from cohortcast.llm.decontamination import benchmark_matches
from cohortcast.llm.repeated_text import remove_repeats
from cohortcast.llm.similar_sets import similar_documents
from tests.llm.texts import documents, made_up_texts


def test_repeated_strings_are_removed(spark):
    texts = {i: (t or "").encode() for i, t in made_up_texts()}
    seen = Counter(t[s : s + 200] for t in texts.values() for s in range(len(t) - 199))
    for row in remove_repeats(documents(spark, made_up_texts())).collect():
        text = texts[row.doc_id]
        covered = {k for s in range(len(text) - 199) if seen[text[s : s + 200]] > 1 for k in range(s, s + 200)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in covered)
        assert sum(s.end - s.start for s in row.removed) == len(covered)
    assert remove_repeats(documents(spark, [])).count() == 0


def _groups(n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_similar_documents_are_grouped(spark):
    for n, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: r.component_id for r in similar_documents(documents(spark, made_up_texts()), n, percent).collect()}
        assert found == _groups(n, percent)
        assert len(set(found.values())) < len(found)
    assert similar_documents(documents(spark, [])).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    item = "What is the name of the large river that runs through the old town of Examplestadt, and where does it end?"
    edited = item.replace("large", "big").upper()
    rows = [(1, f"Before. {item} After."), (2, f"Some text {edited} more text"), (3, item[: len(item) // 2]), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert (found[1, 7].start, found[1, 7].end, found[1, 7].edits) == (8, 8 + len(item), 0)
    assert found[2, 7].edits == 4


def _edits(item: str, text: str) -> int:
    """The smallest edit distance of the item to any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_no_item_edited_up_to_the_limit_is_missed(spark):
    pick = random.Random(8)
    prose = lambda size: "".join(pick.choices("abcdefghij klmnop", k=size))
    items, rows, expected = [prose(size) for size in (40, 47, 71, 120, 250, 330, 400)], [], {}
    for i in range(140):  # edits are made up for the test and spread over the whole item
        item, more = items[i % 7], i % 2
        edited = list(item)
        for at in sorted(pick.sample(range(len(item)), len(item) // 10 + more), reverse=True):
            edited[at : at + 1] = pick.choice(["", "z", edited[at] + "y"])
        text = prose(90) + "".join(edited) + prose(50)
        rows.append((i, text))
        edits = _edits(item, text)
        if edits <= len(item) // 10:
            expected[i, i % 7] = edits
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert len(expected) >= 70
    assert {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(documents(spark, rows), benchmark).collect()} == expected
