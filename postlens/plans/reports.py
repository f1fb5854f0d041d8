"""Topic reports: term tables, word-cloud data and answers to stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.polarity import CATEGORIES
from postlens.functions.text import remove_noise, remove_terms, tokenize, utc_day
from postlens.operators import labelling, posts as post_ops, requests as req_ops, terms as term_ops
from postlens.operators.shares import class_counts, pct, zero_filled_shares
from postlens.plans.corpus import DEFAULT_TOPIC, labelled, topic_labelled
from postlens.sources import tables
from postlens.sources.workspace import materialize

CLOUD_SCOPES = ("all", "positive", "negative")


def stop_removed_terms(spark: SparkSession, data_dir: str, rows: DataFrame, topic: str | None,
                       key: str = "post_id") -> DataFrame:
    """``rows`` with ``terms``: tokens of clean_text minus stop terms and topic terms."""
    topic_terms = post_ops.require_terms(topic) if topic is not None else []
    stops = tables.read_stop_terms(spark, data_dir)
    with_tokens = rows.withColumn("_tokens", tokenize(F.col("clean_text")))
    return term_ops.remove_stop_terms(with_tokens, "_tokens", key, stops, topic_terms) \
        .drop("_tokens")


def remove_stop_terms(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each labelled post's tokens without stop terms and the topic's terms."""
    return stop_removed_terms(spark, data_dir, labelled(spark, data_dir), topic) \
        .select("post_id", "terms")


def remove_noise_terms(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """As :func:`remove_stop_terms`, then without link leftovers and bare numbers."""
    rows = stop_removed_terms(spark, data_dir, labelled(spark, data_dir), topic)
    return term_ops.remove_noise_terms(rows).select("post_id", "terms")


def topic_terms_table(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                      noise: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """A topic's labelled posts with their (stop- and optionally noise-free) terms."""
    rows = stop_removed_terms(spark, data_dir, topic_labelled(spark, data_dir, topic, carry), topic)
    return term_ops.remove_noise_terms(rows) if noise else rows


def term_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Occurrences of each term in a topic's English posts."""
    return term_ops.term_counts(topic_terms_table(spark, data_dir, topic))


def topic_term_trends(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per UTC day of writing, occurrences of each term in a topic's English posts.

    Follows how a topic's vocabulary shifts, next to its daily class shares.
    """
    rows = topic_terms_table(spark, data_dir, topic, carry=("created_at",)) \
        .withColumn("day", utc_day(F.col("created_at")))
    return term_ops.term_counts(rows, keys=("day",))


def class_term_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Term occurrences per lexicon category of a topic's posts."""
    return term_ops.term_counts(topic_terms_table(spark, data_dir, topic), keys=("category",))


def fold_plurals(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A topic's term counts with simple plurals merged into their singular."""
    return term_ops.fold_plurals(materialize(term_counts(spark, data_dir, topic), "term-counts"))


def collocations(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                 threshold: float = term_ops.COLLOCATION_THRESHOLD) -> DataFrame:
    """Strongly associated adjacent word pairs in a topic's posts."""
    rows = materialize(topic_terms_table(spark, data_dir, topic, noise=False)
                       .select("post_id", "terms"), "topic-terms")
    return term_ops.collocations(rows, threshold=threshold)


def class_collocations(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                       threshold: float = term_ops.COLLOCATION_THRESHOLD) -> DataFrame:
    """Strong word pairs found separately within each lexicon category."""
    rows = materialize(topic_terms_table(spark, data_dir, topic, noise=False)
                       .select("post_id", "category", "terms"), "topic-terms")
    return term_ops.collocations(rows, keys=("category",), threshold=threshold)


def _scoped(rows: DataFrame, category: str = "category") -> DataFrame:
    """One copy of each row for scope 'all' and one for its category's scope."""
    scopes = F.array(F.lit("all"), F.col(category))
    return rows.withColumn("scope", F.explode(scopes)) \
        .filter(F.col("scope").isin(*CLOUD_SCOPES))


def scoped_term_counts(rows: DataFrame, category: str = "category") -> DataFrame:
    """``scope, term, n`` over all rows and over those of a category with a cloud."""
    return term_ops.term_counts(_scoped(rows, category), keys=("scope",))


def scoped_counts(rows: DataFrame, category: str = "category") -> DataFrame:
    """``scope, term, n`` with plurals folded within each scope.

    The counts are written once before folding, which reads them twice.
    """
    return term_ops.fold_plurals(materialize(scoped_term_counts(rows, category), "scoped-counts"),
                                 keys=("scope",))


def top_terms(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
              k: int = term_ops.TOP_TERMS) -> DataFrame:
    """Top ``k`` terms of the all/positive/negative clouds of a topic."""
    rows = topic_terms_table(spark, data_dir, topic)
    return term_ops.top_terms(scoped_counts(rows), keys=("scope",), k=k)


def cloud_terms(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                k: int = term_ops.TOP_TERMS,
                threshold: float = term_ops.COLLOCATION_THRESHOLD) -> DataFrame:
    """Complete word-cloud tables: plurals folded, strong pairs promoted, top ``k``."""
    rows = materialize(topic_terms_table(spark, data_dir, topic, noise=False)
                       .select("post_id", "category", "terms"), "topic-terms")
    scoped = _scoped(rows)
    pairs = term_ops.collocations(scoped, keys=("scope",), threshold=threshold)
    counts = term_ops.fold_plurals(materialize(
        term_ops.term_counts(term_ops.remove_noise_terms(scoped), keys=("scope",)), "scoped-counts"),
        keys=("scope",))
    promoted = term_ops.promote_pairs(counts, pairs.select("scope", "term", "n"), keys=("scope",))
    return term_ops.top_terms(promoted, keys=("scope",), k=k)


# ---------------------------------------------------------------- requests

def parse_topic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms, validity, language and cap of every stored request."""
    return req_ops.parse_topic_requests(tables.read_topic_requests(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    return parse_topic_requests(spark, data_dir).filter(~F.col("valid")) \
        .select("request_id", "reason")


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.valid_requests(tables.read_topic_requests(spark, data_dir))


def _capped_posts(spark: SparkSession, data_dir: str, reqs: DataFrame,
                  with_kept_terms: bool = False) -> DataFrame:
    """Per distinct (lang, topic, cap): its capped posts labelled by the lexicon.

    Returns ``lang, topic_key, cap, terms`` plus the labelled columns.  The
    language filter of the labelling job is replaced by the request's own.
    ``with_kept_terms`` adds ``kept``, each post's tokens without stop and noise
    terms, worked out once per post however many requests select it.
    """
    combos = reqs.select("lang", "topic_key", "terms", "cap").dropDuplicates(
        ["lang", "topic_key", "cap"])
    topics = combos.select("lang", "topic_key", "terms").dropDuplicates(["lang", "topic_key"])
    # Only posts with some version matching some requested topic can qualify,
    # so only their versions are deduplicated.
    raw = tables.read_posts(spark, data_dir)
    candidates = req_ops.match_topics(post_ops.with_resolved(raw), topics)
    # The current posts feed both the matching and the labelling: computed once.
    cur = materialize(post_ops.current_posts_of(raw, candidates), "current")
    # Requests with and without a cap both read the matches.
    matched = materialize(req_ops.match_topics(post_ops.with_resolved(cur), topics,
                                               carry=("created_at",)), "matches")
    selected = materialize(req_ops.cap_matches(matched, combos.select("lang", "topic_key", "cap")),
                           "selected")
    lexicon = tables.read_lexicon(spark, data_dir)
    # A post selected by several requests is labelled once: the semi-join keeps
    # the current posts that any request needs.
    needed = cur.join(selected.select("post_id"), "post_id", "left_semi")
    labels = labelling.label_posts(needed, lexicon, lang=None)
    if with_kept_terms:
        labels = stop_removed_terms(spark, data_dir, labels, None) \
            .withColumn("kept", remove_noise(F.col("terms"))).drop("terms")
    scored = selected.join(labels, "post_id")
    return scored.join(topics, ["lang", "topic_key"])


def _attach_to_requests(per_combo: DataFrame, reqs: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    cond = [per_combo["_lang"] == reqs["lang"], per_combo["_key"] == reqs["topic_key"],
            per_combo["_cap"].eqNullSafe(reqs["cap"])]
    return reqs.select("request_id", "lang", "topic_key", "cap") \
        .join(per_combo, cond).select("request_id", *extra)


def request_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon class counts and shares over each valid request's newest posts."""
    reqs = _valid_requests(spark, data_dir)
    combos = reqs.select("lang", "topic_key", "cap").distinct()
    posts = _capped_posts(spark, data_dir, reqs)
    counts = class_counts(posts, keys=("lang", "topic_key", "cap"))
    shares = _zero_fill_nullsafe(counts, combos)
    renamed = shares.select(F.col("lang").alias("_lang"), F.col("topic_key").alias("_key"),
                            F.col("cap").alias("_cap"), "category", "n", "total", "pct")
    return _attach_to_requests(renamed, reqs, ("category", "n", "total", "pct"))


def shares_of_matches(matched: DataFrame, reqs: DataFrame) -> DataFrame:
    """Request shares from the current posts known to match the requests' topics.

    ``matched``: ``lang, topic_key, post_id, created_at`` and ``category`` (null when
    the labelling rules, language aside, drop the post); ``reqs``: ``request_id, lang,
    topic_key, cap``.  Used where the matches are maintained, as on a stream.
    """
    combos = reqs.select("lang", "topic_key", "cap").distinct()
    selected = req_ops.cap_matches(matched, combos, carry=("category",))
    counts = class_counts(selected.filter(F.col("category").isNotNull()),
                          keys=("lang", "topic_key", "cap"))
    shares = _zero_fill_nullsafe(counts, combos)
    renamed = shares.select(F.col("lang").alias("_lang"), F.col("topic_key").alias("_key"),
                            F.col("cap").alias("_cap"), "category", "n", "total", "pct")
    return _attach_to_requests(renamed, reqs, ("category", "n", "total", "pct"))


def _zero_fill_nullsafe(counts: DataFrame, combos: DataFrame) -> DataFrame:
    """Zero-filled shares per combination, matching null caps to null caps."""
    grid = combos.withColumn("category", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])))
    c = counts.select(F.col("lang").alias("_l"), F.col("topic_key").alias("_k"),
                      F.col("cap").alias("_c"), F.col("category").alias("_cat"), "n", "total")
    cond = [grid["lang"] == c["_l"], grid["topic_key"] == c["_k"],
            grid["cap"].eqNullSafe(c["_c"]), grid["category"] == c["_cat"]]
    joined = grid.join(c, cond, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return joined.select("lang", "topic_key", "cap", "category", n.alias("n"),
                         total.alias("total"), pct(n, total).alias("pct"))


def request_top_terms(spark: SparkSession, data_dir: str, k: int = term_ops.TOP_TERMS) -> DataFrame:
    """Top ``k`` folded terms of each valid request's capped posts."""
    reqs = _valid_requests(spark, data_dir)
    posts = _capped_posts(spark, data_dir, reqs, with_kept_terms=True)
    kept = remove_terms(F.col("kept"), F.col("terms"))
    with_terms = posts.withColumn("_cap_key", F.coalesce(F.col("cap"), F.lit(-1))) \
        .select("lang", "topic_key", "cap", "_cap_key", kept.alias("terms"))
    gkeys = ("lang", "topic_key", "_cap_key")
    counts = term_ops.fold_plurals(
        materialize(term_ops.term_counts(with_terms, keys=gkeys), "request-counts"), keys=gkeys)
    top = term_ops.top_terms(counts, keys=gkeys, k=k)
    renamed = top.select(F.col("lang").alias("_lang"), F.col("topic_key").alias("_key"),
                         F.when(F.col("_cap_key") >= 0, F.col("_cap_key")).alias("_cap"),
                         "term", "rank", "n")
    return _attach_to_requests(renamed, reqs, ("term", "rank", "n"))


def topic_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon shares for every distinct requested topic over all English posts."""
    reqs = _valid_requests(spark, data_dir)
    topics = reqs.select(F.lit("en").alias("lang"), "topic_key", "terms") \
        .dropDuplicates(["topic_key"])
    rows = labelled(spark, data_dir, carry=("raw_text", "lang"))
    matched = req_ops.match_topics(rows, topics, carry=("category",))
    counts = class_counts(matched, keys=("topic_key",))
    return zero_filled_shares(counts, topics, ["topic_key"]) \
        .select("topic_key", "category", "n", "total", "pct")
