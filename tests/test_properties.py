"""Random inputs: Spark expressions against plain Python implementations."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import lexicon as L

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])

# Characters that exercise every branch of the cleaning pattern.
ALPHABET = st.sampled_from(list("aZ09_@:/.#'&;- \t\n\r") + [" ", "\u0085", "é", "ß",
                                                            "٣", "😀", " ", "Ⅻ"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=60)


def py_clean(text: str) -> str:
    blanked = regex.sub(T.CLEAN_PATTERN, " ", text)
    return regex.sub(" +", " ", blanked).strip(" ")


@SETTINGS
@given(TEXTS)
def test_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.clean_text(F.col("t"))).collect()]
    assert got == [py_clean(t) for t in texts]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "t string")
             .select(T.clean_text(F.col("t"))).collect()]
    assert again == got


@SETTINGS
@given(TEXTS)
def test_terms_and_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(T.text_terms(F.col("t")).alias("terms"),
                     T.tokenize(T.clean_text(F.col("t"))).alias("tokens")).collect()
    for t, r in zip(texts, rows):
        assert r.terms == [x.lower() for x in regex.findall("[A-Za-z0-9]+", t)]
        assert r.tokens == py_clean(t).lower().split()


LEXICON = {"good": (0.5, 1.0, False), "bad": (-0.5, 1.0, False), "meh": (0.125, 1.0, False),
           "very": (0.25, 2.0, True), "so": (0.0, 1.5, True), "bit": (0.0, 0.5, True)}
NEGATORS = ("no", "not", "never")
WORDS = st.sampled_from([*LEXICON, *NEGATORS, "x", "y"])


def py_polarity(tokens: list[str]) -> float:
    """The scoring rules written directly, scanning right to left for hits."""
    entries = [LEXICON.get(t) for t in tokens]
    hit = [False] * len(tokens)
    for i in reversed(range(len(tokens))):
        if entries[i] is not None:
            follows_hit = i + 1 < len(tokens) and hit[i + 1]
            hit[i] = not (entries[i][2] and follows_hit)
    values = []
    for i, e in enumerate(entries):
        if not hit[i]:
            continue
        prev = entries[i - 1] if i > 0 else None
        after_mod = prev is not None and prev[2]
        negated = (i > 0 and tokens[i - 1] in NEGATORS) or \
            (after_mod and i > 1 and tokens[i - 2] in NEGATORS)
        v = e[0]
        if after_mod:
            v = max(-1.0, min(1.0, v / prev[1] if negated else v * prev[1]))
        if negated:
            v *= -0.5
        values.append(v)
    return sum(values) / len(values) if values else 0.0


@SETTINGS
@given(st.lists(st.lists(WORDS, max_size=9), min_size=30, max_size=80))
def test_polarity_matches_python(spark, docs):
    lex = spark.createDataFrame([(w, *v) for w, v in LEXICON.items()],
                                "word string, polarity double, intensity double, is_modifier boolean")
    df = spark.createDataFrame(list(enumerate(docs)), "id long, tok array<string>")
    got = {r.id: r for r in L.score_tokens(df, "tok", "id", lex, NEGATORS).collect()}
    for i, tokens in enumerate(docs):
        expected = py_polarity(tokens)
        assert abs(got[i].polarity - expected) < 1e-9
        want = "negative" if round(expected, 9) < 0 else "positive" if round(expected, 9) > 0 \
            else "neutral"
        assert got[i].category == want
