"""The weak labelling job: current posts to (text, clean text, polarity, category)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import NEGATORS, clean_text, strip_newlines
from postlens.operators.lexicon import score_tokens
from postlens.operators.posts import filter_language

LABELLED_COLUMNS = ("post_id", "author", "text", "clean_text", "polarity", "category")


def prepare_text(current: DataFrame) -> DataFrame:
    """Add ``author``, ``raw_text``, ``text`` (line feeds deleted) and ``complete``."""
    raw = F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text"))
    author = F.col("user.screen_name")
    text = strip_newlines(raw)
    # Text is left without line feeds if it is left without leading ones, which is cheaper to tell.
    complete = (author.isNotNull() & (author != "") & (F.ltrim(raw, F.lit("\n")) != ""))
    return (current
            .withColumn("author", author)
            .withColumn("raw_text", raw)
            .withColumn("text", text)
            .withColumn("complete", F.coalesce(complete, F.lit(False))))


def label_prepared(prepared: DataFrame, lexicon: DataFrame,
                   negators: Sequence[str] = NEGATORS,
                   carry: Sequence[str] = (), validate: bool = True) -> DataFrame:
    """Clean, score and drop unusable rows of :func:`prepare_text` output."""
    # Filtering on a computed column makes Spark clean every text twice; on a generated
    # column it does not.  Clean words are parted by single spaces.
    cleaned = (prepared.filter(F.col("complete"))
               .withColumn("clean_text", F.explode_outer(F.array(clean_text(F.col("text")))))
               .filter(F.col("clean_text") != "")
               .withColumn("_tokens", F.split(F.lower(F.col("clean_text")), " ")))
    scored = score_tokens(cleaned, "_tokens", "post_id", lexicon, negators, validate)
    return scored.select(*LABELLED_COLUMNS, *carry)


def label_posts(current: DataFrame, lexicon: DataFrame, lang: str | None = "en",
                negators: Sequence[str] = NEGATORS, carry: Sequence[str] = (),
                validate: bool = True) -> DataFrame:
    """Label current posts: ``post_id, author, text, clean_text, polarity, category``.

    ``current`` holds one row per post (see ``current_posts``).  Keeps posts in
    ``lang`` (``None`` keeps all), takes the original's text for reposts with
    line feeds deleted, drops rows with a null/empty author or text, cleans,
    scores with the lexicon and drops rows that clean to nothing.  ``carry``
    names extra input columns to keep (for example ``created_at``).
    """
    src = current if lang is None else filter_language(current, lang)
    return label_prepared(prepare_text(src), lexicon, negators, carry, validate)
