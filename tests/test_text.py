"""Cleaning, tokenizing and term extraction on hand-written texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as T

# Made-up post texts, one per cleaning rule.
CLEAN_CASES = [
    ("@bob I love it!!! https://t.co/Ab1", "I love it"),
    ("#Spark rocks", "Spark rocks"),
    ("@john_doe hi", "doe hi"),
    ("don't stop", "don t stop"),
    ("R&amp;D", "R amp D"),
    ("café olé", "caf ol"),
    ("me@example.com", "me com"),
    ("www.example.com/a", "www example com a"),
    ("greathttps://t.co/x ok", "ok"),
    ("@bobhttps://t.co/x", "t co x"),
    ("https://t.co/x next", "next"),
    ("caféhttp://x y", "y"),
    ("3.5 stars\t\tOK", "3 5 stars OK"),
    ("😀 :)", ""),
    ("http://", "http"),
    ("good\nday", "good day"),
    ("RT @a: hi", "RT hi"),
    (None, None),
    ("", ""),
    ("   ", ""),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame(CLEAN_CASES, "text string, expected string")
    rows = df.select(T.clean_text(F.col("text")).alias("got"), "expected").collect()
    for r in rows:
        assert r.got == r.expected


def test_clean_is_idempotent_and_ascii(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEAN_CASES if t is not None], "text string")
    once = df.select(T.clean_text(F.col("text")).alias("c"))
    twice = once.select("c", T.clean_text(F.col("c")).alias("cc")).collect()
    for r in twice:
        assert r.c == r.cc
        assert all(ch.isascii() and (ch.isalnum() or ch == " ") for ch in r.c)
        assert "  " not in r.c and r.c == r.c.strip()


def test_strip_newlines_glues_words(spark):
    df = spark.createDataFrame([("good\nday",)], "t string")
    got = df.select(T.clean_text(T.strip_newlines(F.col("t")))).first()[0]
    assert got == "goodday"


@pytest.mark.parametrize("topic,terms", [
    (" #Spark ", ["spark"]), ("#SPARK", ["spark"]), ("Spark", ["spark"]), ("!!!", []),
    ("", []), ("#café", ["caf"]), ("#Apache-Spark", ["apache", "spark"]),
    ("spark spark", ["spark", "spark"]), ("K9", ["9"]),
])
def test_topic_terms(spark, topic, terms):
    assert T.topic_terms_py(topic) == terms
    got = spark.createDataFrame([(topic,)], "t string").select(T.text_terms(F.col("t"))).first()[0]
    assert got == terms


def test_tokenize(spark):
    df = spark.createDataFrame([("Good  good Spark",), ("",), ("  ",), (None,)], "t string")
    got = [r[0] for r in df.select(T.tokenize(F.col("t"))).collect()]
    assert got == [["good", "good", "spark"], [], [], None]


def test_token_list_round_trip(spark):
    df = spark.createDataFrame([(["good", "day"],), ([],), (["a", "a"],)], "tokens array<string>")
    printed = df.select("tokens", T.format_token_list(F.col("tokens")).alias("s"))
    rows = printed.select("tokens", "s", T.parse_token_list(F.col("s")).alias("back")).collect()
    assert rows[0].s == "['good', 'day']" and rows[1].s == "[]"
    for r in rows:
        assert r.back == r.tokens


def test_noise_removal_keeps_whole_words(spark):
    df = spark.createDataFrame([(["jobs", "amp", "2024", "class", "amplify", "a", "co", "https"],)],
                               "t array<string>")
    assert df.select(T.remove_noise(F.col("t"))).first()[0] == ["jobs", "class", "amplify", "a"]
