"""Lexicon scoring rules and lexicon validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import tokenize
from postlens.operators import lexicon as L

# A made-up lexicon and texts.
LEXICON = [("good", 0.5, 1.0, False), ("great", 0.75, 1.0, False), ("bad", -0.5, 1.0, False),
           ("very", 0.25, 2.0, True), ("slightly", 0.0, 0.5, True)]
SCHEMA = "word string, polarity double, intensity double, is_modifier boolean"

CASES = [
    ("Good", 0.5, "positive"),
    ("good bad", 0.0, "neutral"),
    ("table", 0.0, "neutral"),
    ("very", 0.25, "positive"),
    ("not good", -0.25, "negative"),
    ("very great", 1.0, "positive"),
    ("not very good", -0.125, "negative"),
    ("isn t good", 0.5, "positive"),
    ("", 0.0, "neutral"),
    (None, None, None),
    # a run of modifiers: the last one before a hit is not a hit, hits alternate
    ("very very good", 0.625, "positive"),
    ("very very", 0.5, "positive"),
    ("very very x", 0.5, "positive"),
    ("slightly bad", -0.25, "negative"),
    ("never slightly bad", 0.5, "positive"),
    ("no", 0.0, "neutral"),
]


@pytest.fixture(scope="module")
def scored(spark):
    lex = spark.createDataFrame(LEXICON, SCHEMA)
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id long, t string")
    docs = docs.withColumn("tok", tokenize(F.col("t")))
    return {r.id: r for r in L.score_tokens(docs, "tok", "id", lex).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cases(scored, i):
    _, polarity, category = CASES[i]
    assert scored[i].polarity == polarity
    assert scored[i].category == category


def test_join_path_matches_inline_path(spark, monkeypatch):
    lex = spark.createDataFrame(LEXICON, SCHEMA)
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id long, t string")
    docs = docs.withColumn("tok", tokenize(F.col("t")))
    inline = {r.id: r.polarity for r in L.score_tokens(docs, "tok", "id", lex).collect()}
    monkeypatch.setattr(L, "MAX_INLINE_WORDS", 1)
    joined = {r.id: r.polarity for r in L.score_tokens(docs, "tok", "id", lex).collect()}
    assert joined == inline


def test_validate_lexicon_rules(spark):
    # made-up broken entries, one per rule
    bad = spark.createDataFrame([
        ("Good", 0.5, 1.0, False), ("dup", 0.1, 1.0, False), ("dup", 0.2, 1.0, False),
        ("nanpol", float("nan"), 1.0, False), ("big", 1.5, 1.0, False),
        ("zero", 0.1, 0.0, True), ("noflag", 0.1, 1.0, None), (None, 0.1, 1.0, False),
        ("feed\n", 0.1, 1.0, False), ("fine", -1.0, 1.0, False),
    ], SCHEMA)
    got = sorted((r.word or "", r.reason) for r in L.validate_lexicon(bad).collect())
    assert got == sorted([("Good", "bad_word"), ("feed\n", "bad_word"),
                          ("dup", "duplicate"), ("dup", "duplicate"),
                          ("nanpol", "bad_polarity"), ("big", "bad_polarity"),
                          ("zero", "bad_intensity"), ("noflag", "bad_flag"), ("", "bad_word")])
    docs = spark.createDataFrame([(1, ["good"])], "id long, tok array<string>")
    with pytest.raises(ValueError):
        L.score_tokens(docs, "tok", "id", bad)
