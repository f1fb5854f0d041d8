"""Keeping the labelled table current as posts keep arriving, by merging.

The stored table holds one row per post with the arrival time of the version it
shows; the label columns are null where that version fails the labelling rules.
A merge takes a set of raw rows and keeps, per post, whichever version arrived
last.  Merging the same rows again changes nothing, and merging an older set after
a newer one cannot bring old versions back.  The merged table is written to a new
folder; the stored table is never rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators import labelling, posts as post_ops
from postlens.sources import tables
from postlens.sources.workspace import materialize


def labelled_versions(posts: DataFrame, lexicon: DataFrame, lang: str = "en") -> DataFrame:
    """``post_id``, ``ingested_at`` and the label columns of each post's latest version."""
    newest = post_ops.current_posts(posts)
    labels = labelling.label_posts(newest, lexicon, lang)
    return newest.select("post_id", "ingested_at").join(labels, "post_id", "left")


def merge_labelled(stored: DataFrame, arrivals: DataFrame, lexicon: DataFrame,
                   lang: str = "en") -> DataFrame:
    """``stored`` (see :func:`labelled_versions`) after merging raw ``arrivals`` by post_id."""
    both = stored.withColumn("_new", F.lit(0)).unionByName(
        labelled_versions(arrivals, lexicon, lang).withColumn("_new", F.lit(1)))
    last = Window.partitionBy("post_id").orderBy(F.col("ingested_at").desc(), F.col("_new").desc())
    return (both.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1")
            .drop("_rn", "_new"))


def labelled_posts(stored: DataFrame) -> DataFrame:
    """The labelled posts of a stored table."""
    return stored.filter(F.col("category").isNotNull()).select(*labelling.LABELLED_COLUMNS)


def upsert_labelled_posts(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Label the posts that arrived before ``cutoff``, then merge the rest in.

    Without a cutoff the midpoint of the arrival times is used.  Returns the
    merged table, which equals labelling all posts at once.
    """
    posts = tables.read_posts(spark, data_dir)
    lexicon = tables.read_lexicon(spark, data_dir)
    if cutoff is None:
        bounds = posts.agg(F.min(F.unix_micros("ingested_at")).alias("lo"),
                           F.max(F.unix_micros("ingested_at")).alias("hi")).collect()[0]
        cutoff_col = F.timestamp_micros(F.lit(((bounds.lo or 0) + (bounds.hi or 0)) // 2))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    before = posts.filter(F.col("ingested_at") < cutoff_col)
    after = posts.filter(F.col("ingested_at") >= cutoff_col)
    stored = materialize(labelled_versions(before, lexicon), "labelled-before")
    return labelled_posts(materialize(merge_labelled(stored, after, lexicon), "labelled-merged"))
