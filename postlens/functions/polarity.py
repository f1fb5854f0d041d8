"""Lexicon polarity of a token array, as JVM array expressions.

Rules (an averaging lexicon scorer in the style of Pattern/TextBlob):

1. A hit is a token found in the lexicon, except a modifier directly followed
   by a hit.  The rule is recursive: in a run of modifiers the hits alternate,
   counted back from the first token after the run.
2. A hit is negated when a negator stands directly before it, or directly
   before the modifier that precedes it.
3. A hit right after a modifier is multiplied by the modifier's intensity
   (divided, when negated), then clamped to [-1, 1].
4. A negated hit is then multiplied by -0.5.
5. Polarity is the mean over hits rounded to 9 decimals; 0.0 without hits;
   null for null tokens.

Scoring works on ``entries``: an array aligned with the tokens holding each
token's lexicon entry ``struct(polarity, intensity, is_modifier)`` or null.
Everything is evaluated per row with higher-order array functions, so scoring
needs no explode, join or shuffle.

Arrays read by index inside a lambda must be materialized columns, never
inline expressions: an inline array expression would be re-evaluated for
every element.  :func:`add_hit_values` therefore works on named columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("positive", "negative", "neutral")


def _is_mod(entry: Column) -> Column:
    return F.coalesce(entry.getField("is_modifier"), F.lit(False))


def _is_negator(tokens: Column, j: Column, negators: Sequence[str]) -> Column:
    if not negators:
        return F.lit(False)
    return F.coalesce(F.get(tokens, j).isin(*negators), F.lit(False))


def add_hit_values(df: DataFrame, tokens: str, entries: str,
                   negators: Sequence[str], out: str = "_hit_values") -> DataFrame:
    """Add ``out``: ``struct(value, negated)`` per hit, in token order.

    ``entries`` must be a column of ``df`` aligned with ``tokens``.
    """
    t, e_all = F.col(tokens), F.col(entries)
    n = F.size(e_all)
    mods = F.col("_mods")

    def is_hit(e: Column, i: Column) -> Column:
        # k: distance to the first non-modifier token after i (0 when the run
        # of modifiers reaches the end).  A non-modifier lexicon word there is
        # a hit, so the modifier right before it is not, the one before is...
        rest = F.slice(mods, i + 2, F.greatest(n - i - 1, F.lit(0)))
        k = F.when(i >= n - 1, F.lit(0)).otherwise(F.array_position(rest, False))
        after = F.get(e_all, i + k.cast("int"))
        modifier_hit = (F.when(k == 0, ((n - i) % 2) == 1)
                        .when(after.isNotNull(), (k % 2) == 0)
                        .otherwise((k % 2) == 1))
        return e.isNotNull() & (~_is_mod(e) | modifier_hit)

    def value(e: Column, i: Column) -> Column:
        prev = F.get(e_all, i - 1)
        after_mod = (i > 0) & _is_mod(prev)
        negated = (((i > 0) & _is_negator(t, i - 1, negators))
                   | (after_mod & (i > 1) & _is_negator(t, i - 2, negators)))
        base = e.getField("polarity")
        intensity = prev.getField("intensity")
        scaled = F.when(negated, base / intensity).otherwise(base * intensity)
        clamped = F.least(F.greatest(scaled, F.lit(-1.0)), F.lit(1.0))
        v = F.when(after_mod, clamped).otherwise(base)
        v = F.when(negated, v * F.lit(-0.5)).otherwise(v)
        return F.when(is_hit(e, i), F.struct(v.alias("value"), negated.alias("negated")))

    return (df.withColumn("_mods", F.transform(e_all, _is_mod))
            .withColumn(out, F.filter(F.transform(e_all, value), lambda v: v.isNotNull()))
            .drop("_mods"))


def mean_polarity(tokens: Column, hit_values: Column) -> Column:
    """Mean hit value rounded to 9 decimals; 0.0 without hits; null for null."""
    total = F.aggregate(hit_values, F.lit(0.0), lambda acc, v: acc + v.getField("value"))
    count = F.size(hit_values)
    mean = F.when(count == 0, F.lit(0.0)).otherwise(total / count)
    return F.when(tokens.isNull(), F.lit(None).cast("double")).otherwise(F.round(mean, 9))


def categorize(p: Column) -> Column:
    """Below 0 negative, above 0 positive, exactly 0 neutral; null stays null."""
    return (F.when(p < 0, F.lit("negative"))
            .when(p > 0, F.lit("positive"))
            .when(p == 0, F.lit("neutral")))
