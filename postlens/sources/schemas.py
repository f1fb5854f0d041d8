"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring types, so a drifting file
fails loudly and the scan reads only the declared (and then pruned) columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

ORIGINAL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("full_text", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER),
    T.StructField("full_text", T.StringType()),
    T.StructField("retweeted_status", ORIGINAL),
])

TRAINING_POSTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("category", T.StringType()),
])

TOPIC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("max_posts", T.IntegerType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("is_modifier", T.BooleanType()),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
])

LABELLED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

TABLES = {
    "posts": POSTS,
    "training_posts": TRAINING_POSTS,
    "topic_requests": TOPIC_REQUESTS,
    "lexicon": LEXICON,
    "stop_terms": STOP_TERMS,
}
