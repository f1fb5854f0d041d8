"""Post versions, search and ranking on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens.operators import posts as P
from postlens.sources.schemas import POSTS


def t(s: int) -> dt.datetime:
    return dt.datetime(2026, 9, 1, 0, 0, s)


# made-up feed: a redelivery, an edit, a null text tie and a repost
ROWS = [
    (1, t(0), t(5), "en", (1, "ann"), "first #Spark", None),
    (1, t(0), t(5), "en", (1, "ann"), "first #Spark", None),
    (1, t(0), t(9), "en", (1, "ann"), "edited #sparkle", None),
    (2, t(1), t(3), "en", (2, "bob"), None, None),
    (2, t(1), t(3), "en", (2, "bob"), "text wins over null", None),
    (3, t(2), t(4), "en", (3, "cy"), "RT @ann: cut", (1, "ann", "first #Spark full")),
    (4, t(2), t(4), "de", (4, "dee"), "spark", None),
]


def test_current_versions_and_search(spark):
    posts = spark.createDataFrame(ROWS, POSTS)
    cur = {r.post_id: r for r in P.current_posts(posts).collect()}
    assert len(cur) == 4
    assert cur[1].full_text == "edited #sparkle"
    assert cur[2].full_text == "text wins over null"
    found = {r.post_id: r.text for r in P.search_posts(P.current_posts(posts), "#Spark").collect()}
    assert found == {3: "first #Spark full"}


def test_rows_that_tie_do_not_depend_on_their_order(spark):
    """A struct of nulls ranks above a null struct, first for the author."""
    rows = [(1, t(0), t(5), "en", None, "same", (None, None, None)),
            (1, t(0), t(5), "en", (None, None), "same", None)]
    for feed in (rows, rows[::-1]):
        kept = P.current_posts(spark.createDataFrame(feed, POSTS).coalesce(1)).first()
        assert kept.user is not None and kept.retweeted_status is None


def test_ranking_without_a_cap(spark):
    days = [dt.timedelta(days=d) for d in (0, 1, 3)]
    rows = [(i, t(i % 7) + days[i % 3]) for i in range(300)]
    # one busy second, its posts apart by fractions of it and in no id order
    rows += [(1000 + i, t(30) + dt.timedelta(microseconds=i * 37 % 900)) for i in range(900)]
    df = spark.createDataFrame(rows, "post_id long, created_at timestamp").repartition(5)
    got = {r.post_id: r.rank for r in P.latest_posts(df, None).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    assert got == {post_id: k + 1 for k, (post_id, _) in enumerate(order)}
    capped = P.latest_posts(df, 10).orderBy("rank").collect()
    assert [r.post_id for r in capped] == [post_id for post_id, _ in order[:10]]


def test_prefiltered_versions_equal_full_dedupe(spark, monkeypatch):
    posts = spark.createDataFrame(ROWS, POSTS)
    condition = (F.col("lang") == "en") & P.matches_topic(
        F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text")), ["spark"])
    full = P.current_posts(posts).filter(condition)
    for broadcast_limit in (2_000_000, 0):
        monkeypatch.setattr(P, "MAX_BROADCAST_IDS", broadcast_limit)
        got = P.current_posts_where(posts, condition).filter(condition)
        assert sorted(map(tuple, got.collect()), key=repr) == \
            sorted(map(tuple, full.collect()), key=repr)
