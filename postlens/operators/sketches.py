"""Approximate answers: hash sampling and bounded-memory frequent terms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 30


def keep_sample(key: Column, fraction: float, seed: int) -> Column:
    """True for a pseudo-random share ``fraction`` of keys, fixed by ``seed``.

    Depends only on the key and seed, so every version of a post is kept or
    dropped together and reruns give the same sample on any partitioning.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))
    return u < F.lit(float(fraction))


def frequent_terms(df: DataFrame, k: int = 100, epsilon: float = 0.001,
                   terms: str = "terms") -> DataFrame:
    """Up to ``k`` frequent terms with ``n_est`` in [true, true + epsilon * N].

    Spark's frequent-items sketch keeps a fixed number of counters per task.  It
    overestimates by at most 3.5 / counters of all occurrences, which sets their
    number; no term is undercounted.
    """
    counters = max(k, math.ceil(3.5 / epsilon))
    found = df.select(F.explode(terms).alias("term")).agg(
        F.expr(f"approx_top_k(term, {int(k)}, {counters})").alias("top"))
    return (found.select(F.inline("top"))
            .select(F.col("item").alias("term"), F.col("count").cast("bigint").alias("n_est"))
            .orderBy(F.col("n_est").desc(), "term"))
