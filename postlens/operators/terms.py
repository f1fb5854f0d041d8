"""Term tables behind the word clouds: filtering, counts, plurals, pairs, top-k.

Term lists live in an ``array<string>`` column ``terms``.  Counting explodes
them and aggregates with map-side combining, so a hot term costs one counter
per task before the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import is_noise_term, remove_noise

# Largest stop list inlined into the plan as a literal array; larger lists are
# applied with a join on the exploded tokens.
MAX_INLINE_STOP_TERMS = 20_000

COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 800


def stop_list(stop_terms: DataFrame) -> list[str] | None:
    """The stop terms as a Python list, or None when too many to inline."""
    rows = stop_terms.select("term").limit(MAX_INLINE_STOP_TERMS + 1).collect()
    if len(rows) > MAX_INLINE_STOP_TERMS:
        return None
    return [r.term for r in rows if r.term is not None]


def remove_stop_terms(df: DataFrame, tokens: str, key: str, stop_terms: DataFrame,
                      topic_terms: Sequence[str] = (), out: str = "terms") -> DataFrame:
    """Add ``out``: ``tokens`` without stop terms and without the topic's terms.

    All occurrences go; the other tokens keep their order and repeats.
    """
    stops = stop_list(stop_terms)
    if stops is not None:
        removed = [*stops, *topic_terms]
        if not removed:
            return df.withColumn(out, F.col(tokens))
        # An IN list of literals becomes a hash set lookup per token.
        return df.withColumn(out, F.filter(F.col(tokens), lambda t: ~t.isin(*removed)))
    exploded = df.select(key, F.posexplode(tokens).alias("_pos", "_t"))
    kept = (exploded.join(stop_terms.select(F.col("term").alias("_t")), "_t", "left_anti")
            .filter(~F.col("_t").isin(*topic_terms) if topic_terms else F.lit(True))
            .groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "_t"))).alias("_kept")))
    return (df.join(kept, key, "left")
            .withColumn(out, F.coalesce(F.transform("_kept", lambda s: s.getField("_t")),
                                        F.array().cast("array<string>")))
            .drop("_kept"))


def remove_noise_terms(df: DataFrame, terms: str = "terms", out: str = "terms") -> DataFrame:
    """Drop ``https``, ``co``, ``amp`` and all-digit tokens from ``terms``."""
    return df.withColumn(out, remove_noise(F.col(terms)))


def term_counts(df: DataFrame, keys: Sequence[str] = (), terms: str = "terms") -> DataFrame:
    """``keys..., term, n``: occurrences of each term, repeats counted."""
    return (df.select(*keys, F.explode(terms).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n")))


def fold_plurals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge ``xs`` into ``x`` when ``x`` is present and ``xs`` does not end in ``ss``.

    One step, judged on the input rows only; ``n`` sums are preserved.
    """
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1)
    candidates = counts.withColumn(
        "_singular", F.when(plural, F.expr("substring(term, 1, length(term) - 1)")))
    present = counts.select(*keys, F.col("term").alias("_singular")) \
        .withColumn("_present", F.lit(True))
    folded = (candidates.join(present, [*keys, "_singular"], "left")
              .withColumn("_target", F.when(F.col("_present"), F.col("_singular"))
                          .otherwise(F.col("term"))))
    return (folded.groupBy(*keys, F.col("_target").alias("term"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def _ll(k: Column, n: Column, x: Column) -> Column:
    floor = F.lit(1e-10)
    return k * F.log(F.greatest(x, floor)) + (n - k) * F.log(F.greatest(F.lit(1.0) - x, floor))


def rate_difference(a: Column, n: Column, b: Column, m: Column) -> Column:
    """Log-likelihood ratio of ``a`` of ``n`` and ``b`` of ``m`` having different rates."""
    pooled = (a + b) / (n + m)
    return F.lit(2.0) * (_ll(a, n, a / n) + _ll(b, m, b / m) - _ll(a, n, pooled) - _ll(b, m, pooled))


def pair_counts(df: DataFrame, keys: Sequence[str] = (), terms: str = "terms") -> DataFrame:
    """``keys..., a, b, n``: places where ``a`` is directly followed by ``b``."""
    t = F.col(terms)
    shifted = F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(t, shifted, lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                     lambda p: p.getField("b").isNotNull())
    return (df.select(*keys, F.explode(pairs).alias("_p"))
            .groupBy(*keys, F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n")))


def collocations(df: DataFrame, keys: Sequence[str] = (), terms: str = "terms",
                 threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Word pairs whose log-likelihood ratio exceeds ``threshold``.

    ``df`` holds one term list per post (stop terms already removed).  Within
    each group of ``keys``: N counts all list entries, c(w) a term's
    occurrences and c(a,b) adjacent occurrences inside one post.  Pairs holding
    a noise term are skipped.  Returns ``keys..., term ('a b'), n, score``.
    """
    if not keys:
        scored = collocations(df.withColumn("_all", F.lit(0)), ["_all"], terms, threshold)
        return scored.drop("_all")
    unigrams = term_counts(df, keys, terms)
    totals = df.groupBy(*keys).agg(F.sum(F.size(terms)).cast("bigint").alias("_N"))
    pairs = pair_counts(df, keys, terms) \
        .filter(~is_noise_term(F.col("a")) & ~is_noise_term(F.col("b")))
    ca = unigrams.select(*keys, F.col("term").alias("a"), F.col("n").alias("_ca"))
    cb = unigrams.select(*keys, F.col("term").alias("b"), F.col("n").alias("_cb"))
    joined = pairs.join(ca, [*keys, "a"]).join(cb, [*keys, "b"])
    # One row per group, so the totals are small enough for every task.
    joined = joined.join(F.broadcast(totals), list(keys))
    k1, n1 = F.col("n").cast("double"), F.col("_ca").cast("double")
    cb_d, total = F.col("_cb").cast("double"), F.col("_N").cast("double")
    k2, n2 = cb_d - k1, total - n1
    p = cb_d / total
    p1 = k1 / n1
    p2 = F.coalesce(F.try_divide(k2, n2), F.lit(0.0))
    score = F.lit(2.0) * (_ll(k1, n1, p1) + _ll(k2, n2, p2) - _ll(k1, n1, p) - _ll(k2, n2, p))
    return (joined.withColumn("score", score)
            .filter(F.col("score") > F.lit(threshold))
            .select(*keys, F.concat_ws(" ", "a", "b").alias("term"),
                    F.col("n").cast("bigint").alias("n"), "score"))


def top_terms(counts: DataFrame, keys: Sequence[str] = (), k: int = TOP_TERMS) -> DataFrame:
    """First ``k`` terms per group by ``n`` desc then term, with ``rank`` and ``weight``.

    ``weight`` is ``n`` over the group's largest ``n``.  The ``rank <= k``
    filter on a ranking window lets Spark keep only k rows per group and task
    before the shuffle, so a dominant group costs k rows per task.
    """
    order = [F.col("n").desc(), F.col("term").asc()]
    if not keys:
        # A distributed top-k: each task keeps k rows, the driver merges them.
        top = counts.orderBy(*order).limit(k)
        w_all = Window.orderBy(*order)
        return top.select(
            "term", F.row_number().over(w_all).cast("int").alias("rank"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = (counts.withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= k))
    top_n = F.max("n").over(Window.partitionBy(*keys))
    return (ranked.withColumn("weight", F.col("n") / top_n)
            .select(*keys, "term", F.col("rank").cast("int").alias("rank"),
                    F.col("n").cast("bigint").alias("n"), "weight"))


def promote_pairs(counts: DataFrame, pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add strong pairs as terms and take their counts from both words.

    ``counts``: ``keys..., term, n`` after :func:`fold_plurals`; ``pairs``:
    output of :func:`collocations`.  A word whose plural was folded is no longer
    among the terms, so its pairs are taken from the singular.  Terms left at 0
    or below are dropped.
    """
    words = pairs.select(*keys, "n", F.explode(F.split("term", " ")).alias("_word"))
    present = counts.select(*keys, F.col("term").alias("_word"), F.lit(True).alias("_present"))
    taken = (words.groupBy(*keys, "_word").agg(F.sum("n").alias("_n"))
             .join(present, [*keys, "_word"], "left")
             .withColumn("term", F.when(F.col("_present"), F.col("_word"))
                         .otherwise(F.expr("substring(_word, 1, length(_word) - 1)")))
             .groupBy(*keys, "term").agg(F.sum("_n").alias("_taken")))
    reduced = (counts.join(taken, [*keys, "term"], "left")
               .withColumn("n", F.col("n") - F.coalesce(F.col("_taken"), F.lit(0)))
               .drop("_taken"))
    merged = reduced.unionByName(pairs.select(*keys, "term", "n"))
    return (merged.groupBy(*keys, "term").agg(F.sum("n").cast("bigint").alias("n"))
            .filter(F.col("n") > 0))
