"""Mix sources to target weights by repeating and thinning whole documents.

Sizes are summed per source; each source's target over its size is its repetition
rate.  A document is taken floor(rate) times, and once more if its hash-seeded draw
falls below the rate's fraction.  Every source draws under the one of ``DRAWS`` seeds
whose outcome lies nearest its target.

Defined results: a null text has size 0; a null source is a source of its own, last
in order.  A source of size 0 has target 0 and none of its documents is taken.  Rows
that repeat a ``doc_id`` share a draw.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize

WEIGHTS = (5, 2, 1)      # by the source's rank, repeating
TOTAL_SHARE = 1.5        # size of the mixture over the size of all documents
MOST_REPEATS = 2.0       # a target stops at this multiple of its source's size
DRAWS = 32               # seeds tried per source

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``rank`` from 0 by source name, null last, without a one-task sort."""
    ordered = materialize(
        sources.orderBy(F.col("source").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id()), "ordered-sources")
    # The upper bits of the id are the sorted part, the lower 33 the row within it.
    part = F.shiftright("at", 33)
    before = (ordered.groupBy(part.alias("part")).count()
              .withColumn("before", F.sum("count").over(
                  Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("part", F.coalesce("before", F.lit(0)).alias("before")))
    return (ordered.withColumn("part", part).join(before, "part")
            .withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1))
            .drop("part", "before", "at"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target``.

    Sources share the mixture by weight; what a source cannot take is shared anew among
    the others until no target lies above its limit.
    """
    ranked = _ranked(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    sources = materialize(ranked.select(
        "source", "source_size", weight.alias("weight"),
        (F.col("source_size") * most_repeats).alias("most")), "weighted-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        now = sources.agg(
            F.count_if(full).alias("n"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if now.n == capped or not now.weight:
            break
        capped, level = now.n, (total * total_share - now.given) / now.weight
    return sources.select("source", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_rates(docs: DataFrame) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target``, ``rate`` and chosen ``seed``."""
    sizes = materialize(docs.select("doc_id", "source", n_words(docs["text"]).alias("size")),
                        "document-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(source_targets(sizes).withColumn("rate", rate), "source-targets")
    taken = [F.sum(sizes["size"] * _copies(sizes["doc_id"], targets["rate"], F.lit(k)))
             for k in range(DRAWS)]
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(words - F.first(targets["target"])).alias("miss"), F.lit(k).alias("seed"))
        for k, words in enumerate(taken)]))
    return materialize(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .groupBy(targets["source"])
        .agg(F.first(targets["source_size"]).alias("source_size"),
             F.first(targets["target"]).alias("target"), F.first(targets["rate"]).alias("rate"),
             nearest["seed"].alias("seed")), "source-rates")


def mixture(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``."""
    rates = source_rates(docs)
    sizes = docs.select("doc_id", "source", n_words(docs["text"]).alias("size"))
    return (sizes.join(rates, sizes["source"].eqNullSafe(rates["source"]))
            .withColumn("copies", _copies(F.col("doc_id"), F.col("rate"), F.col("seed")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: every row of ``docs`` as many times as it is taken."""
    rates = source_rates(docs)
    times = F.sequence(F.lit(1), _copies(docs["doc_id"], rates["rate"], rates["seed"]).cast("int"))
    taken = _copies(docs["doc_id"], rates["rate"], rates["seed"]) > 0
    return (docs.join(rates, docs["source"].eqNullSafe(rates["source"])).filter(taken)
            .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(times))
            .select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture of the documents table."""
    return mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
