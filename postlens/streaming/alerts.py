"""Alerts on a stream: a day on which a topic's negative share jumps above its past week.

A post counts on the UTC day it was written.  Rows that arrive more than
``LATE_HOURS`` after that are late: they go to a table of their own and change
nothing.  So a day is settled once arrivals have moved far enough past it, and
the stream forgets its posts: their versions leave the state, and later batches
read only the days that can still change.  What stays is one count per topic and day.

Posts must arrive in order of ``ingested_at``, as far as whole micro-batches go.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import NEGATORS, utc_day
from postlens.operators import labelling, requests as req_ops
from postlens.operators.terms import rate_difference
from postlens.streaming import tables
from postlens.streaming.jobs import run_until_caught_up
from postlens.streaming.versions import latest_versions

LATE_HOURS = 72
BASE_DAYS = 7
ALERT_SCORE = 10.0

# A post is one post_id written at one time.
_MATCHES = ("post struct<post_id: bigint, created_at: timestamp>, ingested_at timestamp, "
            "topics array<string>, negative boolean, batch_id bigint, day date")
_COUNTS = "day date, topic_key string, n bigint, n_negative bigint, batch_id bigint"


def stream_topic_alerts(spark: SparkSession, stream: DataFrame, lexicon: DataFrame,
                        requests: DataFrame, out_dir: str, checkpoint_dir: str,
                        negators: Sequence[str] = NEGATORS) -> None:
    """Follow the negative share of every requested topic, day by day.

    Tables under ``out_dir``: ``late`` (rows that came too late), ``days`` (counts per
    topic and day; read them with :func:`topic_days`) and ``alerts``, which gets each
    alert once, in the batch that settles its day.
    """
    topics = req_ops.valid_requests(requests) \
        .select(F.lit("en").alias("lang"), "topic_key", "terms").dropDuplicates(["topic_key"])
    late = F.col("ingested_at") > F.col("created_at") + F.expr(f"INTERVAL '{LATE_HOURS}' HOUR")

    def handle(posts: DataFrame, batch_id: int) -> None:
        posts = posts.withColumn("day", utc_day(F.col("created_at")))
        since, newest = posts.agg(F.min("day"), F.max(utc_day(F.col("ingested_at")))).first()
        if since is None:                          # a batch that only clears the state
            return
        _write_matches(spark, posts, lexicon, topics, negators, since, out_dir, batch_id)
        _write_days(spark, since, out_dir, batch_id)
        before = _newest_arrival(spark, out_dir, batch_id)
        tables.write_batch(spark.createDataFrame([(newest,)], "newest date"),
                           f"{out_dir}/arrivals", batch_id)
        settled = topic_days(spark, out_dir).filter(F.col("alert") & (F.col("day") <= _settled(newest)))
        if before is not None:
            settled = settled.filter(F.col("day") > _settled(before))
        tables.write_batch(settled, f"{out_dir}/alerts", batch_id)

    # The clock of the state: never ahead of the arrivals, even if a post's own time is.
    timely = stream.filter(~late).withColumn("clock", F.least("created_at", "ingested_at")) \
        .withWatermark("clock", f"{LATE_HOURS} hours")
    run_until_caught_up(latest_versions(timely, "created_at", "clock"), handle, checkpoint_dir,
                        "stream_topic_alerts")
    (stream.filter(late).writeStream.format("parquet").option("path", f"{out_dir}/late")
     .option("checkpointLocation", f"{checkpoint_dir}-late").trigger(availableNow=True)
     .start().awaitTermination())


def _settled(newest: date) -> date:
    """The last day that no arrival can change any more."""
    return newest - timedelta(days=1 + LATE_HOURS // 24)


def _newest_arrival(spark: SparkSession, out_dir: str, batch_id: int) -> date | None:
    """Day of the newest arrival before a batch; null for the first one."""
    if batch_id == 0:
        return None
    return spark.read.schema("newest date, batch_id bigint").parquet(f"{out_dir}/arrivals") \
        .filter(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]


def _write_matches(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, topics: DataFrame,
                   negators: Sequence[str], since: date, out_dir: str, batch_id: int) -> None:
    """Store the topics of the touched ``posts``; none where an edit has ended a match."""
    keyed = posts.withColumn("post_id", F.struct("post_id", "created_at"))
    labels = labelling.label_posts(keyed, lexicon, "en", negators, carry=("raw_text", "lang"))
    found = req_ops.match_topics(labels, topics, carry=("category",)).groupBy("post_id").agg(
        F.collect_list("topic_key").alias("topics"),
        (F.first("category") == "negative").alias("negative"))
    rows = keyed.select("post_id", "ingested_at", "day").join(found, "post_id", "left")
    if batch_id:
        stored = spark.read.schema(_MATCHES).parquet(f"{out_dir}/matches") \
            .filter((F.col("day") >= since) & (F.col("batch_id") < batch_id)) \
            .select(F.col("post").alias("post_id"), F.lit(True).alias("stored")).distinct()
        rows = rows.join(stored, "post_id", "left").filter("topics is not null or stored").drop("stored")
    else:
        rows = rows.filter("topics is not null")
    rows.withColumnRenamed("post_id", "post").write.mode("overwrite").partitionBy("day") \
        .parquet(f"{out_dir}/matches/batch_id={batch_id}")


def _write_days(spark: SparkSession, since: date, out_dir: str, batch_id: int) -> None:
    """Count every day from ``since`` on again; a row without topic stands for the day itself."""
    latest = F.max_by(F.struct("topics", "negative"), F.struct("ingested_at", "batch_id"))
    current = spark.read.schema(_MATCHES).parquet(f"{out_dir}/matches") \
        .filter((F.col("day") >= since) & (F.col("batch_id") <= batch_id)) \
        .groupBy("day", "post").agg(latest.alias("row"))
    topics = F.concat(F.array(F.lit(None).cast("string")),
                      F.coalesce("row.topics", F.array().cast("array<string>")))
    counts = current.select("day", F.explode(topics).alias("topic_key"), "row.negative") \
        .groupBy("day", "topic_key").agg(F.count("*").alias("n"),
                                         F.count_if("negative").alias("n_negative"))
    tables.write_batch(counts, f"{out_dir}/days", batch_id)


def topic_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every topic's days as last counted, each against the ``BASE_DAYS`` before it.

    ``score`` is the log-likelihood ratio of both negative shares being different, null
    without posts in the days before; ``alert`` marks a higher share with a score above
    ``ALERT_SCORE``.
    """
    newest = F.max("batch_id").over(Window.partitionBy("day"))
    days = spark.read.schema(_COUNTS).parquet(f"{out_dir}/days").withColumn("newest", newest) \
        .filter("batch_id = newest and topic_key is not null")
    week = Window.partitionBy("topic_key").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    a, n, b, m = (F.col(c).cast("double") for c in ("n_negative", "n", "base_negative", "base_n"))
    score = F.when(m > 0, F.round(rate_difference(a, n, b, F.nullif(m, F.lit(0.0))), 6))
    return days.select(
        "topic_key", "day", "n", "n_negative",
        F.coalesce(F.sum("n").over(week), F.lit(0)).alias("base_n"),
        F.coalesce(F.sum("n_negative").over(week), F.lit(0)).alias("base_negative")) \
        .withColumn("score", score) \
        .withColumn("alert", F.coalesce((F.col("score") > ALERT_SCORE) & (a * m > b * n), F.lit(False)))
