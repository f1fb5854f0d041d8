"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so (a sentence or line end), so equal
passages give equal chunks wherever they stand.  Each chunk gets a 128-bit
identifier, verified on the whole corpus: every distinct chunk text is moved once,
and no two of them may share an identifier.  A document is then the ordered list of
its chunk identifiers, and only these short lists are grouped and joined.

Defined results: a null text counts as empty; empty texts are equal to each other.
Of equal texts the largest ``doc_id`` stays, a null one only if all are null.  Rows
that repeat a ``doc_id`` with the same text count as rows of the group and share its
result.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.joins import without
from postlens.sources.workspace import materialize

# A chunk runs to the first sentence or line end after 512 characters, and to 8,192
# characters where there is none.
CHUNK_PATTERN = r"(?s).{512,8191}?(?:\n|[.!?] )|.{1,8192}"

Identifier = Callable[[Column, int], Column]


def chunk_identifier(chunk: Column, salt: int) -> Column:
    """128 bits of a chunk's content as two longs."""
    return F.array(F.xxhash64(chunk, F.lit(2 * salt)), F.xxhash64(F.lit(2 * salt + 1), chunk))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK_PATTERN), F.lit(0))


def verified_salt(docs: DataFrame, identify: Identifier = chunk_identifier) -> int:
    """The first salt under which different chunks of ``docs`` have different identifiers."""
    chunks = docs.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    salt = 0
    while True:
        distinct = chunks.select(identify(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        shared = distinct.groupBy("id").count().filter("count > 1")
        if shared.isEmpty():
            return salt
        salt += 1


def exact_groups(docs: DataFrame, identify: Identifier = chunk_identifier) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    salt = verified_salt(docs, identify)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
        F.flatten(F.transform(_chunks(F.col("text")), lambda c: identify(c, salt))).alias("recipe"))
    # Only texts that occur more than once need a partner; the table of these groups
    # is written so that the join below can split a recipe shared by many rows.
    groups = materialize(
        rows.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1"), "copy-groups")
    found = rows.join(groups, "recipe", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger ``doc_id`` repeats."""
    # The digest's first 64 bits tell rows apart that repeat a doc_id with another text.
    def short(digest: Column) -> Column:
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    dropped = materialize(exact_groups(docs).filter("not kept")
                          .select("doc_id", short(F.col("text_sha256")).alias("digest")),
                          "exact-copies")
    digest = short(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    return without(docs, dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"])
                   & (digest == dropped["digest"]))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents table."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
