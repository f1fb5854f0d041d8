"""Audit how far the sources of a language differ in the words they use.

Each task runs its texts through Arrow's compute functions: lower case, split into terms,
dictionary codes, and hash aggregation to partial counts per source and term.  Spark
merges the partial counts.  The terms that enough documents of a language hold are kept
and dealt out in columnar shards, terms by sources, in which the divergence of every two
sources is summed; the shards' sums are added up.

A group (a source within a language, or the whole language) gives a term the share
``p = 1 + floor(SCALE * (count + 2) / (N + 2 V))``, where N counts the group's kept terms
and V the language's.  Two shares diverge by ``floor((p - q)^2 / (p + q))``.  All of it is
integer arithmetic, so results do not depend on the order of rows.

Defined results: null texts, languages and sources read as empty; a source without kept
terms still has its rows against the other sources; repeated rows are documents of their
own; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.batches import by_text_size
from postlens.llm.joins import broadcast_if_short
from postlens.sources.workspace import materialize

MIN_DOCUMENTS = 10       # documents of a language that must hold a term
TOP_TERMS = 10           # telling terms reported per source
SCALE = 1_000_000_000
GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII other than letters lies between terms
TEXT_BYTES = 1 << 24     # text counted at once
SHARD_CELLS = 1 << 15    # counts (terms by sources) of a shard, more where it has more pairs


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_text_size(batch, "text", TEXT_BYTES):
            terms = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), pattern=GAP)
            words = pc.list_flatten(terms).dictionary_encode()
            uses = pa.table({"row": pc.list_parent_indices(terms), "term": words.indices})
            uses = uses.filter(pc.greater(pc.binary_length(words.dictionary.take(words.indices)), 0))
            per_document = uses.group_by(["row", "term"]).aggregate([([], "count_all")])
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            rows = per_document["row"]
            counts = pa.table({"lang": lang.indices.take(rows), "source": source.indices.take(rows),
                               "term": per_document["term"], "n": per_document["count_all"]}) \
                .group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])
            yield from pa.table({
                "lang": lang.dictionary.take(counts["lang"]),
                "source": source.dictionary.take(counts["source"]),
                "term": words.dictionary.take(counts["term"]),
                "n": counts["n_sum"], "documents": counts["count_all"]}).to_batches()


def term_uses(docs: DataFrame) -> DataFrame:
    """``lang, term, n, uses``: kept terms with their count in the language and per source."""
    partial = docs.mapInArrow(_partial_counts,
                              "lang string, source string, term string, n long, documents long")
    merged = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"),
                                                           F.sum("documents").alias("documents"))
    return (merged.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"),
                 F.collect_list(F.struct("source", "n")).alias("uses"))
            .filter(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A group's scaled share of a term; the wide product stays exact for any count."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _shares(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """:func:`share` for arrays, by long division in three steps that stay within 64 bits."""
    quotient, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + rest // denominators
        rest = rest % denominators
    return quotient + 1


def _pair_sums(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of every two sources of a language, summed over a shard's terms."""
    sources = groups["source"].combine_chunks()
    uses = terms["uses"].combine_chunks()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    flat = uses.flatten()
    counts[pc.index_in(flat.field("source"), sources).to_numpy(zero_copy_only=False),
           pc.list_parent_indices(uses).to_numpy()] = flat.field("n").to_numpy()
    shares = _shares(counts, (groups["total"].to_numpy() + 2 * groups["terms"].to_numpy())[:, None]) \
        if len(terms) else counts
    sums = np.array([((shares - one) ** 2 // (shares + one)).sum(axis=1) for one in shares])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()),
                     "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)),
                     "value": pa.array(sums[one, other], pa.int64())})


def source_pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: divergence of each source from each other of its language.

    ``uses`` is as :func:`term_uses` returns it; ``groups`` has ``lang, source, total, terms``.
    """
    sources = F.count("*")
    cells = F.greatest(F.lit(SHARD_CELLS), sources * sources)
    shards = materialize(groups.groupBy("lang").agg(
        F.ceil(F.greatest(F.max("terms") * sources, F.lit(1)) / cells).alias("shards")),
        "language-shards")
    dealt = uses.join(broadcast_if_short(shards), "lang") \
        .select("lang", F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard"), "uses")
    to_shards = groups.join(shards, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        "source", "total", "terms")
    sums = dealt.groupBy("lang", "shard").cogroup(to_shards.groupBy("lang", "shard")) \
        .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank``: terms a source uses more than its language does."""
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    known = materialize(groups.join(languages, "lang"), "source-totals")
    rows = uses.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_n"),
                       F.inline("uses")).join(broadcast_if_short(known), ["lang", "source"])
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")),
                            F.col("p") + F.col("q"))
    return ranked(rows.withColumns({"p": p, "q": q}).filter(F.col("p") > F.col("q"))
                  .select("lang", "source", "item", value.alias("value"))) \
        .filter(F.col("rank") <= TOP_TERMS)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def divergences(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language of ``docs`` (``text``, ``lang``, ``source``).

    Returns ``lang, source, part, item, value, rank``: in part ``pair`` all other sources
    of the language, most divergent first, and in part ``term`` the ``TOP_TERMS`` terms
    that mark the source most.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("text", "lang", "source")])
    uses = materialize(term_uses(texts), "term-uses")
    totals = uses.select("lang", F.inline("uses")).groupBy("lang", "source") \
        .agg(F.sum("n").alias("total"))
    kept = uses.groupBy("lang").agg(F.count("*").alias("terms"))
    none = F.lit(0).cast("long")
    groups = materialize(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .select("lang", "source", F.coalesce("total", none).alias("total"),
                F.coalesce("terms", none).alias("terms")), "source-groups")
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, rows in (("pair", ranked(source_pairs(uses, groups))),
                                ("term", telling_terms(uses, groups)))]
    return parts[0].unionByName(parts[1])


def document_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use of the sources of the documents table, compared within each language."""
    return divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
