"""Small document tables the tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns carry names that jobs use for columns of their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "size int, rate double, digest string, component long, anchor long, at int")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]]) with further columns that may clash."""
    filled = [(*r, *[None] * (4 - len(r)), 7, 7, 7.0, "x", 7, 7, 7) for r in rows]
    return spark.createDataFrame(filled, SCHEMA)


def words(seed: int, count: int, vocabulary: int = 400) -> str:
    """A text of ``count`` invented words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


# Null and blank texts, one character, a null id, a row delivered twice, a long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "é"), (5, words(5, 40)), (5, words(5, 40)),
    (None, words(5, 40)), (7, words(7, 20_000)), (8, "x" * 30_000), (9, " ß　字 \x00 end"),
]
