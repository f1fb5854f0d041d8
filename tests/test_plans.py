"""Physical plan checks: where shuffles, limits and broadcasts happen."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from postlens.functions.text import clean_text
from postlens.operators import labelling, models as M, posts as P
from postlens.plans import corpus
from postlens.sources.schemas import POSTS
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_stays_in_the_jvm(spark):
    plan = plan_of(corpus.labelled(spark, sf_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "lexicon.parquet" not in plan  # the checked lexicon is inlined, not joined


def test_dedupe_limits_each_task_before_the_shuffle(spark):
    plan = plan_of(corpus.current_posts(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_post_copies(spark):
    # made-up feed where one post's copies are a third of all rows
    t = dt.datetime(2026, 9, 1)
    hot = [(7, t, t, "en", (1, "a"), "same", None)] * 3000
    rest = [(i, t, t + dt.timedelta(seconds=i), "en", (1, "a"), f"post {i}", None)
            for i in range(8, 6008)]
    df = spark.createDataFrame(hot + rest, POSTS).repartition(6)
    cur = P.current_posts(df)
    assert cur.count() == 6001
    assert cur.filter("post_id = 7").count() == 1


def test_cleaning_takes_words_out_instead_of_blanking_the_rest(spark):
    posts = spark.range(3).select(F.col("id").cast("string").alias("text"))
    assert "regexp_replace" not in plan_of(posts.select(clean_text(F.col("text"))))


def test_labelling_cleans_each_text_once(spark):
    t = dt.datetime(2026, 9, 1)
    # made-up posts: one with words, one that cleans to nothing
    posts = spark.createDataFrame([(1, t, t, "en", (1, "a"), "Good  day, @bob!", None),
                                   (2, t, t, "en", (1, "a"), "@bob !!!", None)], POSTS)
    lexicon = spark.createDataFrame([("good", 0.5, 1.0, False)],
                                    "word string, polarity double, intensity double, is_modifier boolean")
    labelled = labelling.label_posts(posts, lexicon)
    assert plan_of(labelled).count("regexp_extract_all") == 1
    assert plan_of(labelled).count("replace(") == 1
    assert [(r.post_id, r.clean_text, r.category) for r in labelled.collect()] == [
        (1, "Good day", "positive")]


def test_predictions_are_unfolded_without_a_filter_that_repeats_them(spark):
    docs = spark.createDataFrame([("good day", "positive"), ("bad day", "negative")] * 3,
                                 "clean_text string, category string")
    models = M.fit_models(docs).models
    found = M.by_model(M.predict_models(models, docs, keep=("category",)))
    assert "Filter" not in plan_of(found)
    assert found.groupBy("model").count().count() == 2 and found.count() == 12
