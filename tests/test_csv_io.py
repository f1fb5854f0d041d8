"""CSV exports read back exactly; old stage files import with a declared schema."""

from __future__ import annotations

from postlens.sources import csv_io

# made-up posts with the characters CSV must survive
POSTS = [("ann", 'say "hi", ok'), ("bob", "line one\rline two"), ("cy", " padded "),
         (None, "no author"), ("dee", None), ("eve", ""), ("fay", "comma, and \"quote\"")]


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(POSTS, "username string, tweet string")
    path = str(tmp_path / "posts")
    csv_io.export_posts(df, path)
    back = csv_io.export_posts(df, path, replace=True).collect()
    expected = [(u, t if t != "" else None) for u, t in POSTS]
    assert sorted(((r.username, r.tweet) for r in back), key=repr) == sorted(expected, key=repr)


def test_labelled_stage_import(spark, tmp_path):
    path = tmp_path / "stage.csv"
    path.write_text(',tweetP,Category\n0,"say ""hi"", ok",positive\n1,,neutral\n'
                    '2,"two\nlines",negative\n3,plain,\n', encoding="utf-8")
    rows = csv_io.read_labelled_stage(spark, str(path)).collect()
    assert [(r.clean_text, r.category) for r in rows] == [
        ('say "hi", ok', "positive"), (None, "neutral"), ("two\nlines", "negative"),
        ("plain", None)]


def test_topic_export_matches_capped_posts(spark):
    from pyspark.sql import functions as F

    from postlens.operators.posts import resolved_text_no_newlines
    from postlens.plans import dashboard
    from tests.conftest import sf_dir, sorted_rows

    folder = sf_dir("sf0.01")
    got = dashboard.export_posts_csv(spark, folder).collect()
    capped = dashboard.capped_topic_posts(spark, folder).select(
        F.col("author").alias("username"),
        F.when(resolved_text_no_newlines() != "", resolved_text_no_newlines()).alias("tweet"))
    assert len(got) == 300
    assert sorted_rows(got) == sorted_rows(capped.collect())


def test_broken_records_are_set_aside(spark, tmp_path):
    good = ['1,"say ""hi"", ok",positive', "2,,", '3,"two\nlines, here",negative', '-4,"","a,b"']
    broken = {'5,"one, ""two""\nthree"': "too_few_fields", "6": "too_few_fields",
              '7,"a,b",c,x': "too_many_fields", 'x8,"a\n""b""",c': "bad_id",
              "9.5,a,b": "bad_id", "99999999999999999999,a,b": "bad_id", ",a,b": "bad_id"}
    path = tmp_path / "export.csv"
    path.write_text("\n".join(["doc_id,clean_text,category", *good, *broken]) + "\n", encoding="utf-8")
    rows = csv_io.import_checked_csv(spark, str(path), str(tmp_path / "out")).collect()
    assert [tuple(r)[:3] for r in rows if r.reason is None and r.record is None] == [
        (1, 'say "hi", ok', "positive"), (2, None, None), (3, "two\nlines, here", "negative"),
        (-4, None, "a,b")]
    assert {r.record: r.reason for r in rows if r.reason} == broken
    assert all(tuple(r)[:3] == (None, None, None) for r in rows if r.reason)
    assert spark.read.parquet(str(tmp_path / "out/records")).count() == len(good)
    assert spark.read.parquet(str(tmp_path / "out/rejected")).count() == len(broken)
