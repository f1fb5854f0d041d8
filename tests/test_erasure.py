"""Erasing authors' posts, their versions and reposts of them."""

from __future__ import annotations

from datetime import datetime

from postlens.plans import erasure
from postlens.sources.schemas import POSTS

AT = datetime(2026, 1, 5)


def post(post_id, user, original=None):
    return post_id, AT, AT, "en", user, f"post {post_id}", original


# made-up posts; author 7 asks to be erased
FEED = [
    post(1, (7, "ann")), post(1, (8, "bob")),          # an older version is by 7
    post(2, (8, "bob"), (1, None, "post 1")),          # repost by id
    post(3, (8, "bob"), (99, "ann", "gone")),          # repost by name
    post(4, (8, "bob"), (99, "Ann", "other name")),
    post(5, None, (None, None, None)), post(6, (None, "ann")), post(7, (7, ""), None),
    post(8, (8, "bob"), (98, "", "no name")), post(9, (8, "bob"), (2, "bob", "a repost's repost")),
]


def test_posts_versions_and_reposts_go(spark, tmp_path):
    posts = spark.createDataFrame(FEED, POSTS)
    authors = spark.createDataFrame([(7,), (None,)], "user_id long")
    labels = spark.createDataFrame([(1, "positive"), (4, "neutral")], "post_id long, category string")
    erased = erasure.erase_authors(posts, authors, {"labels": labels}, str(tmp_path / "out"))
    assert sorted(map(tuple, erased.collect())) == [
        (1, "own", 2), (2, "repost", 1), (3, "repost", 1), (7, "own", 1)]
    left = spark.read.parquet(str(tmp_path / "out/posts"))
    assert sorted(r.post_id for r in left.collect()) == [4, 5, 6, 8, 9]
    assert [r.post_id for r in spark.read.parquet(str(tmp_path / "out/labels")).collect()] == [4]
    assert erasure.erased_posts(left, authors).count() == 0
    redelivered = erasure.without_erased(posts, erased)
    assert sorted(r.post_id for r in redelivered.collect()) == [4, 5, 6, 8, 9]
