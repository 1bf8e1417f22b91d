"""Small made-up documents with the odd rows that every operator must take."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, shard string, spans string"


def made_up_texts() -> list[tuple[int, str | None]]:
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnopqrst", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    shared, long = prose(60), prose(4000)
    near = prose(150).split()
    texts = [None, "", "  \n ", "one", "Two words", shared, shared, prose(90) + "\n" + shared + "\n" + prose(80), "spam " * 300, long, long[3000:9000], "é è ü 漢字 " * 60]
    for i in range(6):
        edited = list(near)
        edited[20 * i] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [prose(pick.randint(20, 300)) for _ in range(25)]
    return list(enumerate(texts))


def documents(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    """With columns named like some of the operators' own."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)
