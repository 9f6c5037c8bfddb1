"""Made-up documents for the tests: near and exact copies, shared passages, and rows with nothing in them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, spans int"


def prose(seed: int, words: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdeéfghilmnorstuv", k=random_.randint(2, 8))) for _ in range(words)]


def texts() -> dict[int, str | None]:
    base, passage = prose(1, 120), " ".join(prose(2, 60))
    found: dict[int, str | None] = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base).upper().replace("É", "é"), 4: None, 5: "", 6: " \n\t", 7: "one two", 8: "one two",
                                    9: "x" * 300, 10: "a b c d e f g " * 40}
    for i in range(20):  # copies with a few words changed
        words = list(base)
        for place in range(i % 4):
            words[(i * 17 + place * 31) % 120] = f"changed{i}{place}"
        found[20 + i] = " ".join(words)
    for i in range(10):  # one passage amid other text
        found[50 + i] = " ".join(prose(100 + i, 80)) + " " + passage + " " + " ".join(prose(200 + i, 40))
    found[70] = "\n".join([" ".join(prose(300, 12))] * 3 + ["", "other line"])
    return found


def documents(spark: SparkSession) -> DataFrame:
    """The texts as rows, with columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t), "clash", 0) for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
