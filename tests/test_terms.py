"""Term tables on small hand-built posts."""

from __future__ import annotations

import math
from collections import Counter

from postlens.operators import terms as T


def rows_of(spark, lists, categories=None):
    data = [(i, lst, (categories or ["positive"] * len(lists))[i]) for i, lst in enumerate(lists)]
    return spark.createDataFrame(data, "post_id long, terms array<string>, category string")


def test_stop_and_topic_removal(spark):
    df = spark.createDataFrame([(1, ["the", "spark", "job", "fast", "fast"]), (2, [])],
                               "post_id long, tokens array<string>")
    stops = spark.createDataFrame([("the",)], "term string")
    got = {r.post_id: r.terms for r in
           T.remove_stop_terms(df, "tokens", "post_id", stops, ["apache", "spark"]).collect()}
    assert got == {1: ["job", "fast", "fast"], 2: []}


def test_stop_removal_join_path(spark, monkeypatch):
    df = spark.createDataFrame([(1, ["the", "spark", "job", "the", "fast"]), (2, ["the"])],
                               "post_id long, tokens array<string>")
    stops = spark.createDataFrame([("the",)], "term string")
    monkeypatch.setattr(T, "MAX_INLINE_STOP_TERMS", 0)
    got = {r.post_id: r.terms for r in
           T.remove_stop_terms(df, "tokens", "post_id", stops, ["spark"]).collect()}
    assert got == {1: ["job", "fast"], 2: []}


def test_fold_and_top_terms_fixture(spark):
    posts = rows_of(spark, [["job", "fast", "fast"], ["jobs", "class"], ["job", "slow"]],
                    ["positive", "positive", "negative"])
    counts = T.fold_plurals(T.term_counts(posts))
    assert {r.term: r.n for r in counts.collect()} == {"job": 3, "fast": 2, "class": 1, "slow": 1}
    top = T.top_terms(counts).orderBy("rank").collect()
    assert [(r.term, r.rank) for r in top] == [("job", 1), ("fast", 2), ("class", 3), ("slow", 4)]
    assert [round(r.weight, 6) for r in top] == [1.0, round(2 / 3, 6), round(1 / 3, 6),
                                                 round(1 / 3, 6)]


def test_fold_rules(spark):
    counts = spark.createDataFrame([("runs", 1), ("class", 2), ("clas", 1), ("s", 4), ("bus", 2),
                                    ("bu", 1)], "term string, n long")
    got = {r.term: r.n for r in T.fold_plurals(counts).collect()}
    assert got == {"runs": 1, "class": 2, "clas": 1, "s": 4, "bu": 3}


def _brute_collocations(lists, threshold=30.0):
    uni = Counter(t for lst in lists for t in lst)
    total = sum(len(lst) for lst in lists)
    pairs = Counter((a, b) for lst in lists for a, b in zip(lst, lst[1:]))

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    out = {}
    for (a, b), k1 in pairs.items():
        if any(w in ("https", "co", "amp") or w.isdigit() for w in (a, b)):
            continue
        n1, k2, n2 = uni[a], uni[b] - k1, total - uni[a]
        p, p1 = uni[b] / total, k1 / n1
        p2 = k2 / n2 if n2 else 0.0
        score = 2 * (ll(k1, n1, p1) + ll(k2, n2, p2) - ll(k1, n1, p) - ll(k2, n2, p))
        if score > threshold:
            out[f"{a} {b}"] = (k1, round(score, 6))
    return out


def test_collocations_against_brute_force(spark):
    fillers = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa"]
    lists = []
    for i in range(24):
        words = [fillers[(i + j) % 10] for j in range(4)]
        lists.append(words[:2] + ["machine", "learning"] + words[2:])
    lists.append(["amp", "co", "amp", "co"])
    lists.append(["2024", "machine"])
    got = {r.term: (r.n, round(r.score, 6)) for r in T.collocations(rows_of(spark, lists)).collect()}
    assert got == _brute_collocations(lists)
    assert "machine learning" in got


def test_pairs_never_span_posts(spark):
    lists = [["a", "b"], ["c", "d"]]
    pairs = {(r.a, r.b) for r in T.pair_counts(rows_of(spark, lists)).collect()}
    assert pairs == {("a", "b"), ("c", "d")}


def test_promoted_pairs_take_their_counts(spark):
    counts = spark.createDataFrame([("all", "a", 5), ("all", "b", 4), ("all", "c", 1),
                                    ("all", "d", 2)], "scope string, term string, n long")
    pairs = spark.createDataFrame([("all", "a b", 3), ("all", "c d", 1)],
                                  "scope string, term string, n long")
    got = {r.term: r.n for r in T.promote_pairs(counts, pairs, keys=("scope",)).collect()}
    assert got == {"a": 2, "b": 1, "d": 1, "a b": 3, "c d": 1}


def test_pairs_of_folded_plurals_take_from_the_singular(spark):
    counts = spark.createDataFrame([("all", "job", 3), ("all", "jobs", 4), ("all", "machine", 6),
                                    ("all", "news", 2)], "scope string, term string, n long")
    pairs = spark.createDataFrame([("all", "machine jobs", 4), ("all", "news job", 1)],
                                  "scope string, term string, n long")
    folded = T.fold_plurals(counts, keys=("scope",))
    got = {r.term: r.n for r in T.promote_pairs(folded, pairs, keys=("scope",)).collect()}
    assert got == {"job": 2, "machine": 2, "news": 1, "machine jobs": 4, "news job": 1}


def test_collocations_never_pair_everything(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = T.collocations(rows_of(spark, [["a", "b"], ["a", "b", "c"]]), threshold=-1e9)
        assert "Cartesian" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 2
    finally:
        spark.conf.set(key, before)
