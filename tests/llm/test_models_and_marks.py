"""Personal data, shards, quality and toxicity on small made-up rows."""

import random

import numpy as np

from cohortcast.llm.private_data import mark_private_data, sanitised
from cohortcast.llm.quality_model import score_quality
from cohortcast.llm.quality_rules import apply_quality_rules
from cohortcast.llm.sharding import shuffle_into_shards
from cohortcast.llm.toxicity import fit_toxicity, highest_segments, maximal_segments, score_toxicity
from tests.llm.texts import documents, made_up_texts


def test_personal_data_and_what_reveals_it(spark):
    # Addresses and numbers are made up for the test; the card number is a public test number.
    rows = [(1, "é mail a.b@example.org, ip 10.0.0.256 or 10.0.0.7"), (2, "card 4111 1111 1111 1111 and +1 (555) 010-9999"), (3, None), (4, "")]
    rows += [(10 + i, f"Text {i}: Zebulon jo@example.org writes number {i}") for i in range(6)] + [(30 + i, f"Plain text writes number {i}") for i in range(60)]
    marked = mark_private_data(documents(spark, rows).drop("spans"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in marked.collect()}
    assert found[1] == [("email", 7, 22), ("ip", 41, 49)]
    assert found[2] == [("card", 5, 24), ("phone", 29, 46)]
    assert found[3] == found[4] == found[30] == []
    assert found[12] == [("email", 16, 30), ("term", 8, 15)]
    clean = {r.doc_id: r.text for r in sanitised(marked).collect()}
    assert clean[12] == "Text 2: [TERM] [EMAIL] writes number 2" and clean[3] is None and clean[30] == "Plain text writes number 0"


def test_revealing_terms_are_marked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"Zebulon\nMail: zebulon.k@example.org\nNumber {i}") for i in range(6)]
    rows += [(10, "Yesterday ZEBULON came.\n\nNobody saw Zebulon leave, or Zebulons"), (11, "é zebulon")] + [(30 + i, f"Mail and number {i}") for i in range(200)]
    clashing = documents(spark, rows).drop("spans").selectExpr("*", "lang as terms", "lang as of", "lang as term", "lang as id")
    marked = mark_private_data(clashing)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in marked.collect()}
    assert found[3] == [("email", 14, 35), ("term", 0, 7), ("term", 14, 21)]
    assert found[10] == [("term", 10, 17), ("term", 36, 43)] and found[11] == [("term", 2, 9)] and found[30] == []
    clean = {r.doc_id: r.text for r in sanitised(marked).collect()}
    assert clean[3] == "[TERM]\nMail: [EMAIL]\nNumber 3" and clean[11] == "é [TERM]"


def test_shards_are_exact_and_lose_nothing(spark):
    docs = spark.range(1003, numPartitions=5).selectExpr("id", "'x' as shard")
    rows = shuffle_into_shards(docs, shards=4, blocks_per_shard=3).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    for shard, size in enumerate([250, 251, 251, 251]):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert shuffle_into_shards(docs.limit(0), shards=4).count() == 0


def test_maximal_segments():
    assert maximal_segments([2.0, 3.0, *[-1.0] * 7, 4.0]) == [(0, 1, 5.0), (9, 9, 4.0)]
    assert maximal_segments([2.0, -1.0, 3.0]) == [(0, 2, 4.0)]
    pick = np.random.default_rng(1)
    lengths = [0, 1, 40, 0, 300, 5]
    weights, first = pick.normal(-0.3, 1, sum(lengths)), np.cumsum([0, *lengths])
    best = [max([s for _, _, s in maximal_segments(weights[a:b].tolist())], default=0) for a, b in zip(first[:-1], first[1:], strict=True)]
    assert np.allclose(highest_segments(weights, first), best)


def test_several_moderately_telling_words_make_a_toxic_passage(spark):
    # Each made-up word is common in clean texts too; only toxic ones have a run of them.
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    telling = ["zonk", "yelp", "vext", "wump", "quob", "jarg"]
    rows, labels = [], []
    for i in range(1200):
        text, toxic = pick.choices(words, k=80), i % 4 == 1
        if toxic:
            text[30:36] = pick.sample(telling, 6)
        else:
            text[pick.randrange(80)] = pick.choice(telling)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows)
    found = score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))).where("held_out").collect()
    assert sum(r.predicted == labels[r.doc_id][1] for r in found) >= 0.97 * len(found)
    starts = [r.passages[0].start for r in found if r.predicted]
    assert starts and all(s == 30 * 6 for s in starts)


def test_models_separate_held_out_rows(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(900):
        text, junk, toxic = pick.choices(words, k=80), i % 5 == 0, i % 4 == 1
        if junk:
            text = [f"{w}$$$" for w in text]
        if toxic:
            for at in (10, 12, 15):  # made-up insults
                text[at] = pick.choice(["grumblehead", "snotfink"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(not junk), int(toxic)))
    docs, known = documents(spark, [*rows, (1000, None), (1001, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scored, column in ((score_quality(docs, known), 1), (score_toxicity(docs, fit_toxicity(docs, known)), 2)):
        found = scored.collect()
        assert len(found) == 902 and all(0 <= r.score <= 1 for r in found)
        held = [r for r in found if r.held_out and r.doc_id < 900]
        assert sum(r.predicted == labels[r.doc_id][column] for r in held) >= 0.95 * len(held)
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs, known).collect()}
    assert sum(kept[i] == bool(q) for i, q, _ in labels) >= 0.95 * 900 and not kept[1000]


def test_empty_tables(spark):
    docs, known = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(docs, known).count() == score_toxicity(docs, fit_toxicity(docs, known)).count() == apply_quality_rules(docs, known).count() == 0
    assert mark_private_data(docs).count() == 0
    some = documents(spark, made_up_texts())
    assert score_quality(some, known).count() == len(made_up_texts())
