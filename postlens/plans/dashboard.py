"""The topic dashboard, its exports and its quick approximate variants."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import tokenize
from postlens.operators import labelling, posts as post_ops, sketches, terms as term_ops
from postlens.operators import models as model_ops
from postlens.operators.shares import class_shares
from postlens.plans import reports, training
from postlens.plans.corpus import DEFAULT_TOPIC, labelled, topic_current
from postlens.sources import csv_io, tables
from postlens.sources.workspace import materialize, run_dir

REPORT_CAP = 300
PREVIEW_ROWS = 10


def capped_topic_posts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                       lang: str = "en", cap: int | None = REPORT_CAP) -> DataFrame:
    """The ``cap`` newest current posts of a topic search (all columns, with rank)."""
    terms = post_ops.require_terms(topic)
    candidates = topic_current(spark, data_dir, topic, lang)
    cur = post_ops.with_resolved(post_ops.filter_language(candidates, lang))
    found = cur.filter(post_ops.matches_topic(F.col("raw_text"), terms))
    return post_ops.latest_posts(found, cap)


def capped_labelled(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                    lang: str = "en", cap: int | None = REPORT_CAP) -> DataFrame:
    """The labelling rules applied to the capped search result."""
    capped = capped_topic_posts(spark, data_dir, topic, lang, cap).drop("author", "raw_text")
    lexicon = tables.read_lexicon(spark, data_dir)
    return labelling.label_posts(capped, lexicon, lang=None)


def report_preview(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                   cap: int = REPORT_CAP, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` labelled posts of a topic report by post_id, with tokens."""
    rows = capped_labelled(spark, data_dir, topic, cap=cap)
    return rows.orderBy("post_id").limit(n).select(
        "post_id", "text", tokenize(F.col("clean_text")).alias("tokens"), "category")


@dataclass
class TopicReport:
    """A topic report's tables, as written under ``path``."""

    path: str
    posts: DataFrame
    shares: DataFrame
    preview: DataFrame
    top_terms: DataFrame


def report_predictions(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                       cap: int | None = REPORT_CAP, lang: str = "en",
                       trained: training.Trained | None = None) -> DataFrame:
    """The posts behind a topic report with tokens and the logistic model's prediction.

    ``position`` counts from 1 by ``post_id``; the first ten are the preview.
    """
    rows = capped_labelled(spark, data_dir, topic, lang, cap)
    trained = trained or training.train_models(spark, data_dir, which=(model_ops.LOGISTIC,))
    found = model_ops.predict(trained.models[model_ops.LOGISTIC], rows,
                              keep=("post_id", "clean_text"))
    return post_ops.number_rows(found, [F.col("post_id")], "position").select(
        "post_id", "position", "clean_text", tokenize(F.col("clean_text")).alias("tokens"),
        "predicted")


def clouds_of(posts: DataFrame, stop_terms: DataFrame, topic: str, k: int = term_ops.TOP_TERMS,
              count: Callable[[DataFrame, str], DataFrame] = reports.scoped_counts) -> DataFrame:
    """Top terms over all ``posts`` (see :func:`report_predictions`) and by predicted class."""
    rows = term_ops.remove_stop_terms(posts, "tokens", "post_id", stop_terms,
                                      post_ops.require_terms(topic))
    return term_ops.top_terms(count(term_ops.remove_noise_terms(rows), "predicted"),
                              keys=("scope",), k=k)


def predicted_shares(posts: DataFrame) -> DataFrame:
    """Count and share of each predicted class."""
    return class_shares(posts, category="predicted", digits=None).select("category", "n", "pct")


def report_rows(posts: DataFrame, shares: DataFrame, clouds: DataFrame) -> DataFrame:
    """A whole report as one table: ``part, scope, item, n, value, predicted``.

    Part ``share`` has a row per class, ``post`` one per post in its position, and
    ``term`` one per term of each cloud.
    """
    def part(rows, name, scope, item, n, value=F.lit(None), predicted=F.lit(None)):
        return rows.select(F.lit(name).alias("part"), scope.alias("scope"), item.alias("item"),
                           n.cast("long").alias("n"), value.cast("double").alias("value"),
                           predicted.cast("string").alias("predicted"))

    whole = F.lit("all")
    return (part(shares, "share", whole, F.col("category"), F.col("n"), F.col("pct"))
            .unionByName(part(posts, "post", whole, F.col("post_id").cast("string"),
                              F.col("position"), predicted=F.col("predicted")))
            .unionByName(part(clouds, "term", F.col("scope"), F.col("term"), F.col("n"),
                              F.col("weight"))))


def report_clouds(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                  cap: int | None = REPORT_CAP, k: int = term_ops.TOP_TERMS,
                  trained: training.Trained | None = None) -> DataFrame:
    """Term clouds of a topic report: all its posts, and those predicted positive or negative."""
    posts = report_predictions(spark, data_dir, topic, cap, trained=trained)
    return clouds_of(materialize(posts, "report-posts"), tables.read_stop_terms(spark, data_dir),
                     topic, k)


def build_topic_report(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                       lang: str = "en", cap: int | None = REPORT_CAP,
                       trained: training.Trained | None = None) -> TopicReport:
    """Write a topic's posts with predictions, class shares, preview and term clouds.

    The capped posts are labelled and classified once; the other tables are
    worked out from the written ones.
    """
    path = run_dir(spark, "topic-report")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    posts = stored(report_predictions(spark, data_dir, topic, cap, lang, trained), "posts")
    preview = posts.filter(F.col("position") <= PREVIEW_ROWS)
    clouds = clouds_of(posts, tables.read_stop_terms(spark, data_dir), topic)
    return TopicReport(path, posts, stored(predicted_shares(posts), "shares"),
                       stored(preview, "preview"), stored(clouds, "top_terms"))


def topic_report(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Predicted class counts and shares of a topic's newest 300 English posts.

    The whole report is written; see :func:`build_topic_report` for its other tables.
    """
    return build_topic_report(spark, data_dir, topic).shares


def export_posts_csv(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                     cap: int = REPORT_CAP, out_path: str | None = None,
                     replace: bool = False) -> DataFrame:
    """Write a topic's collected posts as ``username,tweet`` CSV; return it read back.

    Without ``out_path`` the file goes to a new folder; a collection written
    again into the same folder replaces the earlier one.
    """
    capped = capped_topic_posts(spark, data_dir, topic, cap=cap)
    rows = capped.select(F.col("author").alias("username"),
                         post_ops.resolved_text_no_newlines().alias("tweet"))
    path = out_path or f"{run_dir(spark, 'export')}/posts_csv"
    return csv_io.export_posts(rows, path, replace=replace)


def approx_class_shares(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                        fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Lexicon class shares of a topic estimated from a hash sample of posts.

    Posts are sampled by ``post_id`` before versions are resolved, so only the
    sample is shuffled.  ``total_est`` scales the sampled total by 1/fraction.
    """
    terms = post_ops.require_terms(topic)
    raw = tables.read_posts(spark, data_dir)
    sampled = raw.filter(sketches.keep_sample(F.col("post_id"), fraction, seed))
    lexicon = tables.read_lexicon(spark, data_dir)
    rows = labelling.label_posts(post_ops.current_posts(sampled), lexicon, carry=("raw_text",))
    topic_rows = rows.filter(post_ops.matches_topic(F.col("raw_text"), terms))
    shares = class_shares(topic_rows)
    return shares.select("category", F.col("n").alias("n_sample"), "pct",
                         (F.col("total") / F.lit(float(fraction))).alias("total_est"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100,
                     epsilon: float = 0.001) -> DataFrame:
    """Frequent terms of all labelled English posts in bounded memory per task."""
    rows = reports.stop_removed_terms(spark, data_dir, labelled(spark, data_dir), None)
    return sketches.frequent_terms(term_ops.remove_noise_terms(rows), k=k, epsilon=epsilon)
