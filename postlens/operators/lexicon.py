"""Lexicon validation and scoring of token arrays against a lexicon table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.polarity import add_hit_values, categorize, mean_polarity
from postlens.functions.text import NEGATORS

# Largest lexicon inlined into the plan as a literal map.  A lexicon is a
# curated word list (tens to thousands of words); above this bound the entries
# are attached with a shuffle join instead.  Tokens are first checked against
# the word set (a hash lookup); only hits search the literal map.
MAX_INLINE_WORDS = 5_000

LEXICON_RULES = ("bad_word", "duplicate", "bad_polarity", "bad_intensity", "bad_flag")


def _with_failed_rules(lexicon: DataFrame) -> DataFrame:
    """The lexicon with ``failed``: the names of the rules each row breaks."""
    word, pol, inten = F.col("word"), F.col("polarity"), F.col("intensity")
    counted = lexicon.withColumn("_occurrences",
                                 F.count(F.lit(1)).over(Window.partitionBy("word")))
    checks = F.array(
        F.when(word.isNull() | (word == "") | word.rlike("[^a-z0-9]"), F.lit("bad_word")),
        F.when(word.isNotNull() & (F.col("_occurrences") > 1), F.lit("duplicate")),
        F.when(pol.isNull() | F.isnan(pol) | (pol < -1) | (pol > 1), F.lit("bad_polarity")),
        F.when(inten.isNull() | F.isnan(inten) | ~(inten > 0), F.lit("bad_intensity")),
        F.when(F.col("is_modifier").isNull(), F.lit("bad_flag")),
    )
    return counted.withColumn("failed", F.filter(checks, lambda r: r.isNotNull())) \
        .drop("_occurrences")


def validate_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row ``(word, reason)`` per lexicon row and failed rule.

    ``bad_word``: null, empty, or anything but a-z and 0-9.  ``duplicate``:
    every row whose word occurs more than once.  ``bad_polarity``: null, NaN
    or outside [-1, 1].  ``bad_intensity``: null, NaN or not above 0.
    ``bad_flag``: null ``is_modifier``.  A clean lexicon gives no rows.
    """
    return _with_failed_rules(lexicon).select("word", F.explode("failed").alias("reason"))


def _refuse(problems: list[tuple[str | None, str]]) -> None:
    if problems:
        listed = ", ".join(f"{word!r}: {reason}" for word, reason in problems[:5])
        raise ValueError(f"lexicon rejected: {listed}")


def require_valid_lexicon(lexicon: DataFrame) -> None:
    """Raise ``ValueError`` when :func:`validate_lexicon` returns any row."""
    _refuse([(r.word, r.reason) for r in validate_lexicon(lexicon).limit(5).collect()])


def _entry_struct(polarity: float, intensity: float, is_modifier: bool) -> Column:
    return F.struct(F.lit(float(polarity)).alias("polarity"),
                    F.lit(float(intensity)).alias("intensity"),
                    F.lit(bool(is_modifier)).alias("is_modifier"))


def lexicon_map(lexicon: DataFrame, validate: bool = False) -> tuple[Column, list[str]] | None:
    """The lexicon as a literal ``map<word, struct(polarity, intensity, is_modifier)>``.

    Returns the map and its words, or None when the lexicon has more than
    ``MAX_INLINE_WORDS`` rows, so nothing of unchecked size is ever inlined
    into a plan.  With ``validate``
    the same single pass also applies the rules of :func:`validate_lexicon`.
    """
    rows = _with_failed_rules(lexicon).select(
        "word", "polarity", "intensity", "is_modifier", "failed") \
        .limit(MAX_INLINE_WORDS + 1).collect()
    if len(rows) > MAX_INLINE_WORDS:
        if validate:
            require_valid_lexicon(lexicon)
        return None
    if validate:
        _refuse([(r.word, reason) for r in rows for reason in r.failed])
    if not rows:
        return F.create_map().cast(
            "map<string,struct<polarity:double,intensity:double,is_modifier:boolean>>"), []
    words = [r.word for r in rows]
    keys = F.array(*[F.lit(w) for w in words])
    values = F.array(*[_entry_struct(r.polarity, r.intensity, r.is_modifier) for r in rows])
    return F.map_from_arrays(keys, values), words


def attach_entries(df: DataFrame, tokens: str, key: str, lexicon: DataFrame,
                   out: str = "_entries", validate: bool = False) -> DataFrame:
    """Add ``out``: each token's lexicon entry or null, aligned with ``tokens``.

    Small lexicons are inlined as a literal map (no join, no shuffle).  Large
    ones are joined on the exploded tokens and gathered back per ``key`` (which
    must be unique per row), a shuffle join that adaptive execution can split
    on hot words.
    """
    inline = lexicon_map(lexicon, validate)
    if inline is not None:
        lex_map, words = inline
        if not words:
            return df.withColumn(out, F.transform(F.col(tokens), lambda t: F.try_element_at(lex_map, t)))
        return df.withColumn(out, F.transform(
            F.col(tokens), lambda t: F.when(t.isin(*words), F.try_element_at(lex_map, t))))
    lex = lexicon.select(
        F.col("word").alias("_w"),
        F.struct("polarity", "intensity", "is_modifier").alias("_entry"))
    hits = (df.select(key, F.posexplode(tokens).alias("_pos", "_w"))
            .join(lex, "_w")
            .groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct("_pos", "_entry"))).alias("_found")))
    return (df.join(hits, key, "left")
            .withColumn(out, F.transform(F.col(tokens),
                                         lambda t, i: F.try_element_at(F.col("_found"), i)))
            .drop("_found"))


def score_tokens(df: DataFrame, tokens: str, key: str, lexicon: DataFrame,
                 negators: Sequence[str] = NEGATORS, validate: bool = True) -> DataFrame:
    """Add ``polarity`` and ``category`` computed from the ``tokens`` column."""
    entries = attach_entries(df, tokens, key, lexicon, validate=validate)
    scored = add_hit_values(entries, tokens, "_entries", negators)
    p = mean_polarity(F.col(tokens), F.col("_hit_values"))
    return (scored.withColumn("polarity", p)
            .withColumn("category", categorize(F.col("polarity")))
            .drop("_entries", "_hit_values"))


def hit_statistics(df: DataFrame, tokens: str, key: str, lexicon: DataFrame,
                   negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Add ``n_tokens``, ``n_hits`` and ``n_negated`` per row."""
    with_values = add_hit_values(attach_entries(df, tokens, key, lexicon), tokens, "_entries",
                                 negators)
    values = F.col("_hit_values")
    return (with_values
            .withColumn("n_tokens", F.coalesce(F.size(F.col(tokens)), F.lit(0)))
            .withColumn("n_hits", F.coalesce(F.size(values), F.lit(0)))
            .withColumn("n_negated", F.coalesce(
                F.size(F.filter(values, lambda v: v.getField("negated"))), F.lit(0)))
            .drop("_entries", "_hit_values"))
