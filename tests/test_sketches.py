"""Sampling and bounded-memory frequent terms against exact answers."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from postlens.operators import sketches


def test_sample_is_repeatable(spark):
    df = spark.range(20000).withColumnRenamed("id", "post_id")
    keep = sketches.keep_sample(F.col("post_id"), 0.1, 5)
    a = {r.post_id for r in df.filter(keep).collect()}
    b = {r.post_id for r in df.repartition(3).filter(keep).collect()}
    assert a == b and 1700 < len(a) < 2300


def test_frequent_terms_error_bound(spark):
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    lists = [rng.choices(vocab, weights, k=rng.randint(0, 12)) for _ in range(4000)]
    df = spark.createDataFrame([(lst,) for lst in lists], "terms array<string>").repartition(4)
    exact = Counter(t for lst in lists for t in lst)
    total = sum(exact.values())
    eps, k = 0.01, 20
    got = sketches.frequent_terms(df, k=k, epsilon=eps).collect()
    assert len(got) == k
    for r in got:
        assert exact[r.term] <= r.n_est <= exact[r.term] + eps * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    must = {t for t, c in exact.items() if c > kth + eps * total}
    assert must <= {r.term for r in got}
    ordered = [(-r.n_est, r.term) for r in got]
    assert ordered == sorted(ordered)
