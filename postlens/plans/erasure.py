"""Erasing authors from all stored data when they ask for it.

An author's own posts go, with every older version, and so do other people's reposts of
them.  The list of erased posts is kept: it cleans the tables made from posts, and keeps
the posts out when the feed delivers them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize


def erased_posts(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """``post_id, reason, n_rows``: the posts to erase for the ``user_id``s in ``authors``.

    ``reason`` is 'own' if any version is by such an author.  Otherwise it is 'repost',
    if any version reposts an own post or names one of the authors' screen names.
    Nulls match nothing.
    """
    rows = posts.select("post_id", F.col("user.id").alias("user_id"),
                        F.col("user.screen_name").alias("name"),
                        F.col("retweeted_status.id").alias("original_id"),
                        F.col("retweeted_status.user_screen_name").alias("original_name"))
    by_author = materialize(
        rows.filter("user_id IS NOT NULL").join(authors, "user_id", "left_semi")
        .select("post_id", "name").distinct(), "posts-of-authors")
    own = by_author.select("post_id").distinct()
    names = by_author.filter("name <> ''").select(F.col("name").alias("original_name"))
    of_posts = rows.filter("original_id IS NOT NULL").join(
        own.withColumnRenamed("post_id", "original_id"), "original_id", "left_semi")
    of_names = rows.filter("original_name IS NOT NULL").join(names, "original_name", "left_semi")
    reposts = of_posts.select("post_id").union(of_names.select("post_id")).distinct() \
        .join(own, "post_id", "left_anti")
    reasons = own.withColumn("reason", F.lit("own")).union(
        reposts.withColumn("reason", F.lit("repost")))
    return posts.select("post_id").join(reasons, "post_id") \
        .groupBy("post_id", "reason").agg(F.count("*").alias("n_rows"))


def without_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` without those of erased posts; also the filter for posts that arrive later."""
    return rows.join(erased.select("post_id"), "post_id", "left_anti").select(*rows.columns)


def erase_authors(posts: DataFrame, authors: DataFrame, derived: dict[str, DataFrame],
                  out_path: str) -> DataFrame:
    """Write ``posts`` and the tables ``derived`` from them without the authors' posts.

    Each table goes to a new folder of its name under ``out_path``; the list of erased
    posts goes to ``erased_posts`` there and is returned.  Rows that stay are unchanged.
    """
    erased_posts(posts, authors).write.parquet(f"{out_path}/erased_posts")
    erased = posts.sparkSession.read.parquet(f"{out_path}/erased_posts")
    for name, table in {"posts": posts, **derived}.items():
        without_erased(table, erased).write.parquet(f"{out_path}/{name}")
    return erased
