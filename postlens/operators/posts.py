"""Operators on the raw post feed: versions, reposts, search and caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import strip_newlines, text_terms, topic_terms_py
from postlens.sources.workspace import materialize

# Largest set of post ids broadcast to every task to pre-filter the feed
# (a hash set of longs: tens of megabytes).  Above it a shuffle semi-join is
# used, whose partitioning the version dedupe then reuses.
MAX_BROADCAST_IDS = 2_000_000

POST_COLUMNS = ("post_id", "created_at", "ingested_at", "lang", "user", "full_text",
                "retweeted_status")


def version_columns() -> list:
    """What makes one version of a post later than another, in priority order.

    Arrival time first, then the greater text (null lowest).  Redeliveries
    that still tie are ordered by their remaining fields, non-null first, so
    the choice never depends on row order.  Last, a struct of nulls ranks above
    a null struct.
    """
    return [F.col("ingested_at"), F.col("full_text"), F.col("retweeted_status.full_text"),
            F.col("user.screen_name"), F.col("user.id"), F.col("lang"), F.col("created_at"),
            F.col("retweeted_status.id"), F.col("retweeted_status.user_screen_name"),
            F.col("user").isNotNull(), F.col("retweeted_status").isNotNull()]


def latest_version_order() -> list:
    """Order of the versions of one post, the current one first."""
    return [c.desc_nulls_last() for c in version_columns()]


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the latest-arriving version.

    Among rows sharing the greatest ``ingested_at`` the greatest ``full_text``
    in code point order wins (null lowest), so exact redeliveries collapse;
    see :func:`version_columns` for the remaining ties.
    One shuffle on ``post_id``.  The ``rn = 1`` filter lets Spark keep only the
    best version of each post in every task before the shuffle, so a post
    redelivered millions of times still moves one row per task.
    """
    w = Window.partitionBy("post_id").orderBy(*latest_version_order())
    return (posts.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def all_versions(posts: DataFrame) -> DataFrame:
    """Every version that was ever a post's current one, with the time ``valid_to`` it ended.

    A version is current from its ``ingested_at`` until the next arrival of its post;
    ``valid_to`` is null for the version that still is.  One shuffle on ``post_id``.
    """
    w = Window.partitionBy("post_id").orderBy(*latest_version_order())
    return (posts.withColumn("valid_to", F.lag("ingested_at").over(w))
            .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ingested_at"))))


def rows_of(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of the posts whose ``post_id`` is in ``ids``.

    The id set is written once; it is broadcast when its counted size is under
    ``MAX_BROADCAST_IDS`` (the feed is then filtered before any shuffle), and
    joined by a shuffle otherwise, whose partitioning a later dedupe reuses.
    """
    ids = materialize(ids.select("post_id").distinct(), "candidate-ids")
    small = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return posts.join(F.broadcast(ids) if small else ids, "post_id", "left_semi")


def current_posts_of(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """Current versions of the posts whose ``post_id`` is in ``ids``."""
    return current_posts(rows_of(posts, ids))


def current_posts_where(posts: DataFrame, condition) -> DataFrame:
    """Current versions of the posts that have at least one version meeting ``condition``.

    Only the versions of those posts are shuffled.  Callers must filter the
    result with a condition that implies ``condition`` on the current version
    (a language and topic test, say); then the result equals filtering
    ``current_posts(posts)``, at a fraction of the shuffle.
    """
    return current_posts_of(posts, posts.filter(condition))


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts whose language code is exactly ``lang``."""
    return posts.filter(F.col("lang") == F.lit(lang))


def with_resolved(posts: DataFrame) -> DataFrame:
    """Add ``author`` and ``raw_text`` (a repost takes its original's text)."""
    return (posts
            .withColumn("author", F.col("user.screen_name"))
            .withColumn("raw_text", F.coalesce(F.col("retweeted_status.full_text"),
                                               F.col("full_text"))))


def resolve_reposts(posts: DataFrame) -> DataFrame:
    """Flatten to ``post_id, author, text, is_repost, original_id``.

    Nothing is dropped or deduplicated; text passes through unchanged.
    """
    return with_resolved(posts).select(
        "post_id", "author", F.col("raw_text").alias("text"),
        F.col("retweeted_status").isNotNull().alias("is_repost"),
        F.col("retweeted_status.id").alias("original_id"))


def require_terms(topic: str | None) -> list[str]:
    terms = topic_terms_py(topic)
    if not terms:
        raise ValueError(f"topic {topic!r} has no letter or digit to search for")
    return terms


def matches_topic(text_col, terms: list[str]):
    """Every term is among the text's terms.

    A cheap substring test runs first; it is implied by an exact match, so it
    only saves the regular expression on posts that cannot match.
    """
    lowered = F.lower(text_col)
    quick = F.lit(True)
    for t in terms:
        quick = quick & (F.instr(lowered, t) > 0)
    term_lit = F.array(*[F.lit(t) for t in terms])
    exact = F.forall(term_lit, lambda t: F.array_contains(text_terms(text_col), t))
    return F.coalesce(quick & exact, F.lit(False))


def search_posts(current: DataFrame, topic: str, lang: str = "en") -> DataFrame:
    """Current posts in ``lang`` whose resolved text holds every topic term.

    Returns ``post_id, created_at, author, text``.  A topic without terms is
    rejected with ``ValueError``.
    """
    terms = require_terms(topic)
    return (with_resolved(filter_language(current, lang))
            .filter(matches_topic(F.col("raw_text"), terms))
            .select("post_id", "created_at", "author", F.col("raw_text").alias("text")))


def newest_first() -> list:
    return [F.col("created_at").desc(), F.col("post_id").desc()]


def latest_posts(matches: DataFrame, n: int | None = 300) -> DataFrame:
    """Keep the ``n`` newest posts with ``rank`` 1 for the newest.

    Order: ``created_at`` then ``post_id``, both descending.  With a cap the
    plan is a distributed top-k (``TakeOrderedAndProject``) and only ``n``
    rows are ranked; ``n=None`` ranks every row with :func:`number_rows`.
    """
    if n is None:
        return number_rows(matches, newest_first(), "rank")
    top = matches.orderBy(*newest_first()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number rows from 1 in a total order, without pulling them into one task.

    The rows are range-partitioned by the whole sort key, so not even one
    busy instant is tied to one task, and written once, because the bounds of
    the ranges can differ between runs.  A row's number is its place in its
    range plus the sizes of the ranges before it (one row per range).
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()),
                         "ordered-rows")
    part = F.shiftright("_at", 33)  # the id's upper bits; the lower 33 count within it
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).count()
               .select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, number.cast("int"))
            .drop("_at", "_part", "_before"))


def resolved_text_no_newlines():
    return strip_newlines(F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text")))
