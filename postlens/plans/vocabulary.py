"""Words that tell groups of posts apart: gaps in the lexicon and emerging phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import NEGATORS, tokenize, utc_day
from postlens.operators import terms as term_ops
from postlens.plans import corpus, reports, training
from postlens.sources import tables
from postlens.sources.workspace import materialize


def review_lexicon(spark: SparkSession, data_dir: str,
                   threshold: float = term_ops.COLLOCATION_THRESHOLD) -> DataFrame:
    """Every word of the labelled corpus and the lexicon, with advice on its polarity.

    'add' marks a word the lexicon lacks though it tells positive from negative documents;
    'flip' marks one whose documents contradict its polarity.
    """
    docs = training.usable(spark, data_dir)
    positive, negative = (F.col("category") == c for c in ("positive", "negative"))
    totals = docs.agg(F.count_if(positive), F.count_if(negative)).first()
    in_positive, in_negative = (F.lit(n).cast("double") for n in totals)
    found = (docs.select("category", F.explode(F.array_distinct(tokenize(F.col("clean_text"))))
                         .alias("word"))
             .groupBy("word").agg(F.count_if(positive).alias("n_positive"),
                                  F.count_if(negative).alias("n_negative")))
    lexicon = tables.read_lexicon(spark, data_dir).select("word", "polarity")
    words = found.join(lexicon, "word", "full").fillna(0, ["n_positive", "n_negative"]) \
        .filter(~F.col("word").isin(*NEGATORS))
    score = F.round(term_ops.rate_difference(F.col("n_positive"), in_positive,
                                             F.col("n_negative"), in_negative), 6)
    # Shares compared without dividing, so equal ones stay equal.
    lean = F.signum(F.col("n_positive") * in_negative - F.col("n_negative") * in_positive)
    advice = F.when(F.col("polarity").isNull(), "add") \
        .when(F.signum("polarity") * lean < 0, "flip")
    return words.withColumn("score", score if all(totals) else F.lit(None).cast("double")) \
        .select("word", "polarity", "n_positive", "n_negative", "score",
                F.when(F.col("score") > threshold, advice).alias("advice"))


def emerging_phrases(spark: SparkSession, data_dir: str,
                     threshold: float = term_ops.COLLOCATION_THRESHOLD) -> DataFrame:
    """Words and word pairs that surge in a week's English posts against all weeks before.

    Reposts share their text, so each distinct text of a week is taken apart once and
    weighs as many posts as show it.
    """
    week = F.trunc(utc_day(F.col("created_at")), "week")
    texts = materialize(
        corpus.labelled(spark, data_dir, carry=("created_at",))
        .groupBy(week.alias("week"), "clean_text")
        .agg(F.count("*").alias("n"), F.min("post_id").alias("post_id")), "weekly-texts")
    terms = term_ops.remove_noise_terms(reports.stop_removed_terms(spark, data_dir, texts, None))
    pairs = F.zip_with("terms", F.slice("terms", 2, F.greatest(F.size("terms"), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    phrases = F.array_distinct(F.concat("terms", F.filter(pairs, lambda p: p.isNotNull())))
    counts = (terms.select("week", "n", F.explode(phrases).alias("phrase"))
              .groupBy("week", "phrase").agg(F.sum("n").alias("n_posts"),
                                             F.count("*").alias("n_texts")))

    def earlier(column: str, *keys: str):
        weeks = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(weeks), F.lit(0))

    # One row per week, so the totals are small enough for every task.
    totals = texts.groupBy("week").agg(F.sum("n").alias("_week")).withColumn("_before", earlier("_week"))
    scored = counts.withColumn("n_before", earlier("n_posts", "phrase")) \
        .join(F.broadcast(totals.filter("_before > 0")), "week") \
        .filter("n_posts * _before > n_before * _week")
    score = term_ops.rate_difference(*(F.col(c) for c in ("n_posts", "_week", "n_before", "_before")))
    return scored.withColumn("score", score).filter(F.col("score") > threshold) \
        .select("week", "phrase", "n_posts", "n_texts", "n_before", "score")
