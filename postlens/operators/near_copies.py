"""Groups of texts that share nearly all of their words.

Two texts are near copies when their sets of distinct tokens are equal or share at least
9/10 of their union.  Equal sets become one row first, so a text copied millions of
times costs no comparison.  Of the others, sets of n and m tokens may differ in at most
(n + m) / 19 tokens.  Tokens are dealt by hash to one part more than that, so near
copies have at least one part in common and meet there.  Short texts also meet by chance, so
each brings a 64-bit sketch: a token flips one bit, so sketches differ in no more bits than sets
in tokens.  Of the pairs that pass, the tokens themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import tokenize
from postlens.operators.components import least_members
from postlens.sources.workspace import materialize

# Least set size of each band.  Near copies lie in the same band or in neighbouring ones.
BANDS = [1]
while BANDS[-1] < 1 << 31:
    BANDS.append(BANDS[-1] * 10 // 9 + 1)
# Parts that tell near copies whose larger set lies in the band.
PARTS = [2 * (above - 1) // 19 + 1 for above in BANDS[1:]]


def token_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens, set_id``: each text's distinct tokens, sorted, and their digest."""
    tokens = F.array_sort(F.array_distinct(tokenize(F.col("clean_text"))))
    return docs.select("doc_id", tokens.alias("tokens")) \
        .withColumn("set_id", F.unhex(F.sha2(F.array_join("tokens", " "), 256)))


def sketch(hashes: Column) -> Column:
    """One bit per value of a token hash modulo 64, set when an odd number of tokens has it."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))


def meeting_pairs(sets: DataFrame) -> DataFrame:
    """``a, b``: pairs of different sets (``first_id``, ``tokens``) that may be near copies."""
    size = F.size("tokens")
    band = F.size(F.filter(F.array(*map(F.lit, BANDS)), lambda low: low <= size))
    hashed = sets.select("first_id", size.alias("n"), band.alias("own_band"),
                         F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes")) \
        .withColumn("sketch", sketch(F.col("hashes")))
    for_band = hashed.withColumn("band", F.explode(F.array(F.col("own_band"), F.col("own_band") + 1))) \
        .withColumn("parts", F.get(F.array(*map(F.lit, PARTS)), F.col("band") - 1)) \
        .filter("parts > 1")  # smaller sets are near copies only when they are equal
    part = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.xxhash64(
        "band", k, F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == k)))
    marks = materialize(for_band.select("first_id", "n", "sketch", F.explode(part).alias("part")), "set-parts")
    one, other = (marks.select(F.col("first_id").alias(c), F.col("n").alias(f"n_{c}"),
                               F.col("sketch").alias(f"sketch_{c}"), "part") for c in "ab")
    return one.join(other, "part").filter(
        "a < b AND 10 * least(n_a, n_b) >= 9 * greatest(n_a, n_b)"
        " AND 19 * bit_count(sketch_a ^ sketch_b) <= n_a + n_b").select("a", "b").distinct()


def near_pairs(sets: DataFrame) -> DataFrame:
    """``a, b``: pairs of different sets (``first_id``, ``tokens``) that are near copies."""
    met = meeting_pairs(sets)
    for c in "ab":
        met = met.join(sets.select(F.col("first_id").alias(c), F.col("tokens").alias(f"tokens_{c}")), c)
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return met.filter(19 * shared >= 9 * (F.size("tokens_a") + F.size("tokens_b"))).select("a", "b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id``: the least ``doc_id`` reachable over near copies.

    ``docs`` has one row per ``doc_id`` with ``clean_text`` not null.  Texts without
    tokens are copies of each other.
    """
    rows = token_sets(docs)
    members = materialize(rows.select("doc_id", "set_id"), "set-members")
    sets = materialize(rows.groupBy("set_id").agg(F.min("doc_id").alias("first_id"),
                                                  F.first("tokens").alias("tokens")), "token-sets")
    # A set goes by its least document, so the least set of a group names the group.
    chained = least_members(near_pairs(sets), "a", "b").withColumnRenamed("node", "first_id")
    groups = sets.select("set_id", "first_id").join(chained, "first_id", "left") \
        .select("set_id", F.coalesce("root", "first_id").alias("group_id"))
    return members.join(groups, "set_id").select("doc_id", "group_id")
