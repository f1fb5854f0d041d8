"""Near duplicates by SimHash, found through the anchor points of a covering code.

A fingerprint has 64 bits: the majority of its shingles' hashes, bit by bit.  The
anchors are the words of the binary Hamming code of length 63, each with the 64th bit
free: every fingerprint lies within one bit of exactly one anchor (covering radius 1).
Two fingerprints two bits apart have a point one bit from both, and the anchor that
covers this point lies within covering radius plus one bit of either.  So each
fingerprint goes to the anchors covering the points one flip away, 33 at most, and is
compared only with those it meets there.  All fingerprints of one anchor lie in a ball
of radius two around it, so no anchor holds more than about 4,000 different ones,
however alike the corpus is.

Defined results: a null or blank text has fingerprint zero and links like any other.
Rows that repeat a ``doc_id`` are compared like different documents.  A null
``doc_id`` names a component only if it holds no other.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.joins import without
from postlens.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2             # the anchors below are laid out for this distance
HASH_SEED = 42
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype=np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        part = hashes[at:at + _ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and its fingerprint ``bits`` as a long."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                            dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(prints, "doc_id long, bits long")


def anchors(bits: Column) -> Column:
    """The anchors covering ``bits`` and all points one flip away.

    Bits 1 to 63 are a word's positions in the Hamming code and bit 0 is free.  The
    exclusive or of the set positions, the syndrome, names the one bit by which a word
    differs from its anchor; zero names none.
    """
    def parity(k: int) -> Column:
        mask = sum(1 << i for i in range(64) if i >> k & 1)
        mask = mask - (1 << 64) if mask >> 63 else mask
        return F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2 * (1 << k)

    syndrome = sum((parity(k) for k in range(1, 6)), parity(0)).cast("int")

    def flip(word: Column, position: Column) -> Column:
        return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))

    def covering(word: Column, at: Column) -> Column:
        return F.when(at == 0, word).otherwise(flip(word, at))

    own = covering(bits, syndrome)
    # Flipping position p leaves the syndrome s ^ p; p and s ^ p lead to the same anchor.
    others = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(63)),
                 lambda p: (syndrome != 0) & (p < p.bitwiseXOR(syndrome))),
        lambda p: covering(flip(bits, p), p.bitwiseXOR(syndrome)))
    return F.concat(F.array(own, own.bitwiseXOR(F.lit(1).cast("long"))), others)


def _links_at_anchor(group: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all fingerprints of one anchor linked by ``max_bits`` or fewer."""
    left = group
    while len(left):
        # Grow one component at a time from its first member.
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            at, front = front[0], front[1:]
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            for other in left[near].tolist():
                yield int(at), other
            front, left = np.concatenate((front, left[near])), left[~near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints linked by ``max_bits`` or fewer."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [edge for group in batch.column(0)
                     for edge in _links_at_anchor(np.array(group.as_py(), np.int64), max_bits)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             ["a", "b"])

    # Each row grows 33-fold here, so the distinct ones are spread over all partitions;
    # by a hash of their own, as Spark takes rows to lie by "bits" already and skips that.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (prints.select("bits").distinct().repartition(parts, F.xxhash64("bits"))
           .select("bits", F.explode(anchors(F.col("bits"))).alias("anchor"))
           .groupBy("anchor").agg(F.collect_list("bits").alias("group"))
           .filter(F.size("group") > 1).select("group"))
    return met.mapInArrow(links, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint``, ``component_id``."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    joined = connected_components(near_links(prints, max_bits))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    labels = materialize(
        first.join(joined, F.col("bits") == F.col("node"), "left")
        .select("bits", "first_id", F.coalesce("component", "bits").alias("component")),
        "fingerprint-components")
    least = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(labels.join(least, "component").select("bits", "component_id"),
                        "component-names")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the least ``doc_id``."""
    dropped = materialize(near_groups(docs).filter("doc_id <> component_id").select("doc_id"),
                          "near-copies")
    return without(docs, dropped, docs["doc_id"] == dropped["doc_id"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
