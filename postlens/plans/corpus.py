"""Jobs over the post feed: versions, search, labelling and lexicon shares.

Each job takes the session and the folder holding the input tables and
returns a DataFrame.  The post feed is deduplicated once per job (one shuffle
on ``post_id``); everything after it is narrow per-post work or small
aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.polarity import CATEGORIES
from postlens.functions.text import NEGATORS, clean_text, strip_newlines, tokenize, utc_day
from postlens.operators import labelling, lexicon as lex_ops, posts as post_ops
from postlens.operators import shares as share_ops
from postlens.sources import tables
from postlens.sources.workspace import materialize, run_dir

DEFAULT_TOPIC = "#Spark"


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.current_posts(tables.read_posts(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post in its latest-arriving version, all seven columns."""
    return current(spark, data_dir).select(*post_ops.POST_COLUMNS)


def resolve_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts flattened to author and text; reposts take the original's text."""
    return post_ops.resolve_reposts(current(spark, data_dir))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every current post (line feeds deleted first)."""
    return current(spark, data_dir).select(
        "post_id", clean_text(strip_newlines(F.col("full_text"))).alias("clean_text"))


def topic_current(spark: SparkSession, data_dir: str, topic: str, lang: str = "en") -> DataFrame:
    """Current versions of the posts with some version in ``lang`` matching ``topic``.

    A superset of the topic's current matches; callers apply the language and
    topic filters again to the current versions.
    """
    terms = post_ops.require_terms(topic)
    raw = F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text"))
    condition = (F.col("lang") == F.lit(lang)) & post_ops.matches_topic(raw, terms)
    return post_ops.current_posts_where(tables.read_posts(spark, data_dir), condition)


def search_posts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                 lang: str = "en") -> DataFrame:
    """Current posts in ``lang`` mentioning every term of ``topic``."""
    return post_ops.search_posts(topic_current(spark, data_dir, topic, lang), topic, lang)


def latest_posts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                 lang: str = "en", n: int | None = 300) -> DataFrame:
    """The ``n`` newest matches of a topic search, ranked from 1."""
    found = search_posts(spark, data_dir, topic, lang)
    return post_ops.latest_posts(found, n).select("post_id", "created_at", "rank")


def labelled(spark: SparkSession, data_dir: str, lang: str | None = "en",
             negators: Sequence[str] = NEGATORS, carry: Sequence[str] = ()) -> DataFrame:
    """Labelled current posts (lazy, not written).

    The language and topic filters apply to each post's current version, so
    they run after the version dedupe: pushing them into the scan would let an
    older version stand in for a current one that fails them.
    """
    lexicon = tables.read_lexicon(spark, data_dir)
    return labelling.label_posts(current(spark, data_dir), lexicon, lang, negators, carry)


def write_labelled(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a labelled table and read it back.

    An existing table at ``path`` is replaced only when ``replace`` is set.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def label_posts(spark: SparkSession, data_dir: str, out_path: str | None = None,
                replace: bool = False) -> DataFrame:
    """Build and write the labelled corpus of current English posts.

    Without ``out_path`` the table goes to a new folder under the shared
    folder; with it, an earlier table there is replaced when ``replace`` is set.
    """
    path = out_path or f"{run_dir(spark, 'labelled')}/labelled_posts"
    return write_labelled(labelled(spark, data_dir), path, replace)


def topic_labelled(spark: SparkSession, data_dir: str, topic: str,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Labelled English posts whose resolved text (line feeds kept) matches ``topic``."""
    terms = post_ops.require_terms(topic)
    found = post_ops.with_resolved(topic_current(spark, data_dir, topic)) \
        .filter(post_ops.matches_topic(F.col("raw_text"), terms)).drop("author", "raw_text")
    return labelling.label_posts(found, tables.read_lexicon(spark, data_dir), "en", carry=carry)


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lexicon category: posts, total and share of all labelled English posts."""
    return share_ops.class_shares(labelled(spark, data_dir))


def topic_lexicon_shares(spark: SparkSession, data_dir: str,
                         topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Lexicon class counts and shares of English posts about a topic, no cap."""
    return share_ops.class_shares(topic_labelled(spark, data_dir, topic)).select("category", "n", "pct")


def topic_originals(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How far a topic's sentiment rests on a few much-reposted originals.

    Per original post: the topic's posts that repeat it (itself included), their
    authors, their lexicon categories and their share of all posts counted.
    """
    rows = materialize(
        topic_labelled(spark, data_dir, topic, carry=("retweeted_status",))
        .select(F.coalesce("retweeted_status.id", "post_id").alias("original_id"),
                "author", "category"), "topic-originals")
    total = rows.count()
    return rows.groupBy("original_id").agg(
        F.count("*").alias("n_posts"), F.countDistinct("author").alias("n_authors"),
        *[F.count_if(F.col("category") == c).alias(f"n_{c}") for c in CATEGORIES],
        (F.lit(100.0) * F.count("*") / F.lit(total)).alias("pct"))


def daily_topic_shares(spark: SparkSession, data_dir: str,
                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per UTC day of writing: lexicon class counts and shares of a topic's posts."""
    rows = topic_labelled(spark, data_dir, topic, carry=("created_at",)) \
        .withColumn("day", utc_day(F.col("created_at")))
    return share_ops.class_shares(rows, keys=("day",)).select("day", "category", "n", "pct")


def label_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of the labelling job, in stage order."""
    raw = tables.read_posts(spark, data_dir)
    cur = labelling.prepare_text(post_ops.current_posts(raw))
    lexicon = tables.read_lexicon(spark, data_dir)
    en = F.col("lang") == "en"
    flagged = (cur.withColumn("_en", F.coalesce(en, F.lit(False)))
               .withColumn("_clean", clean_text(F.col("text"))))
    stages = flagged.agg(
        F.count(F.lit(1)).alias("current"),
        F.count_if(F.col("_en")).alias("english"),
        F.count_if(F.col("_en") & F.col("complete")).alias("complete"),
        F.count_if(F.col("_en") & F.col("complete") & (F.col("_clean") != "")).alias("labelled"))
    lex_ops.require_valid_lexicon(lexicon)
    raw_n = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw").alias("stage"), "n")
    rest = stages.select(F.expr(
        "stack(4, 'current', current, 'english', english, "
        "'complete', complete, 'labelled', labelled) as (stage, n)"))
    return raw_n.unionByName(rest)


def _no_author() -> Column:
    return F.col("user").isNull() | F.col("user.screen_name").isNull()


def _no_text() -> Column:
    bare = F.translate(F.col("full_text"), " \t\n\r\u00a0", "")
    return F.col("full_text").isNull() | (F.length(bare) == 0)


def has_required_fields() -> Column:
    """Whether a raw post has an author, a text and a language."""
    return ~_no_author() & ~_no_text() & F.col("lang").isNotNull()


def quarantine_rules(posts: DataFrame) -> DataFrame:
    """Raw rows with every rule they fail, as ``post_id, ingested_at, reason, n``.

    Exact copies collapse first (map-side, so even a row copied millions of
    times moves once per task), then each distinct row is judged once.
    """
    return judge_rows(posts.groupBy(*post_ops.POST_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")),
                      posts)


def judge_rows(distinct_rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Every rule that distinct rows with their number of ``_copies`` fail.

    ``copy`` counts the surplus exact copies of a row; ``superseded`` marks the
    older versions of a post among ``posts``.  Rows passing every rule leave no row.
    """
    # Only posts with a later arrival have superseded rows.  Their newest times
    # are written once, so that the join can split a post with many versions.
    newest = materialize(
        posts.groupBy("post_id").agg(F.min("ingested_at").alias("_oldest"),
                                     F.max("ingested_at").alias("_newest"))
        .filter("_oldest < _newest").select("post_id", "_newest"), "newest-arrivals")
    judged = distinct_rows.join(newest, "post_id", "left")
    reasons = F.array(
        F.when(_no_author(),
               F.struct(F.lit("no_author").alias("reason"), F.col("_copies").alias("n"))),
        F.when(_no_text(), F.struct(F.lit("no_text").alias("reason"), F.col("_copies").alias("n"))),
        F.when(F.col("lang").isNull(),
               F.struct(F.lit("no_lang").alias("reason"), F.col("_copies").alias("n"))),
        F.when(F.col("_copies") > 1,
               F.struct(F.lit("copy").alias("reason"), (F.col("_copies") - 1).alias("n"))),
        F.when(F.col("ingested_at") < F.col("_newest"),
               F.struct(F.lit("superseded").alias("reason"), F.col("_copies").alias("n"))),
    )
    failed = judged.select("post_id", "ingested_at",
                           F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("_r"))
    return (failed.groupBy("post_id", "ingested_at", F.col("_r.reason").alias("reason"))
            .agg(F.sum("_r.n").cast("bigint").alias("n")))


def quarantine_posts(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     replace: bool = False) -> DataFrame:
    """Write rejected raw rows with reasons to their own table and return it.

    The accepted rows are the input minus the quarantined ones; they are not
    rewritten.  An existing table at ``out_path`` is replaced only when
    ``replace`` is set.
    """
    path = out_path or f"{run_dir(spark, 'quarantine')}/quarantined_posts"
    quarantine_rules(tables.read_posts(spark, data_dir)).write \
        .mode("overwrite" if replace else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lexicon row and rule it fails; empty for a usable lexicon."""
    return lex_ops.validate_lexicon(tables.read_lexicon(spark, data_dir))


def usable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents once per ``doc_id`` (repeated rows are copies)."""
    return tables.read_training_posts(spark, data_dir).dropDuplicates(["doc_id"])


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens of each training document with non-null text."""
    docs = usable_training(spark, data_dir).filter(F.col("clean_text").isNotNull())
    tokens = tokenize(F.col("clean_text"))
    return docs.select("doc_id", tokens.alias("tokens"),
                       F.size(tokens).cast("int").alias("n_tokens"))


def score_polarity(spark: SparkSession, data_dir: str,
                   negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Lexicon polarity and category of every training document's clean text."""
    docs = usable_training(spark, data_dir).withColumn("_tokens", tokenize(F.col("clean_text")))
    lexicon = tables.read_lexicon(spark, data_dir)
    return lex_ops.score_tokens(docs, "_tokens", "doc_id", lexicon, negators) \
        .select("doc_id", "polarity", "category")


def lexicon_coverage(spark: SparkSession, data_dir: str,
                     negators: Sequence[str] = NEGATORS) -> DataFrame:
    """How many labelled posts, tokens and hits the lexicon reaches."""
    lexicon = tables.read_lexicon(spark, data_dir)
    rows = labelled(spark, data_dir, negators=negators) \
        .withColumn("_tokens", tokenize(F.col("clean_text")))
    stats = lex_ops.hit_statistics(rows, "_tokens", "post_id", lexicon, negators)
    return stats.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("n_hits") > 0).alias("n_with_hits"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_hits").cast("bigint").alias("n_hits"),
        F.sum("n_negated").cast("bigint").alias("n_negated"),
        F.count_if((F.col("category") == "neutral") & (F.col("n_hits") == 0))
        .alias("neutral_without_hits"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ("n_posts", "n_with_hits", "n_tokens", "n_hits", "n_negated",
                "neutral_without_hits")])

