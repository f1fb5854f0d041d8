"""Repeated byte strings, found with suffix arrays of bounded shards.

A string that two documents share has the same anchor in both (see ``repeats``).
Stretches of text whose anchor occurs in one document only are sifted out; the others
meet their like in the shard of their anchor.  Each shard's suffix array, built by
induced sorting, brings equal strings together; where neighbours in it share 50 bytes,
every copy but that of the least ``doc_id`` is removed from its document.

Defined results: a null text is empty.  Lengths count UTF-8 bytes, and a removal may cut
a character, so the kept text is binary.  A document without ``doc_id`` neither loses
bytes nor makes others lose them.  Rows that repeat a ``doc_id`` never take bytes from
each other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.repeats import (
    Windows, byte_units, mark_copies, repeated_spans, window_anchors,
)
from postlens.llm.suffix_array import common_prefixes, suffix_array
from postlens.sources.workspace import materialize

WINDOW_BYTES = 50
ANCHOR_BYTES = 20


def _window_anchors(data: bytes) -> np.ndarray:
    if len(data) < WINDOW_BYTES:
        return np.empty(0, np.uint64)
    return window_anchors(byte_units(data), WINDOW_BYTES, ANCHOR_BYTES)


def shared_spans(docs: np.ndarray, stretches: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Spans (stretch, start, end) made of strings that a smaller document holds too."""
    lengths = np.array([len(s) for s in stretches])
    begins = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(stretches), np.uint8)
    owner = np.repeat(np.arange(len(stretches)), lengths)
    order = suffix_array(text, WINDOW_BYTES)
    whole = order + WINDOW_BYTES <= (begins + lengths)[owner[order]]
    order = order[whole]
    same = common_prefixes(text, order, WINDOW_BYTES)
    doc = docs[owner[order]]
    heads = np.flatnonzero(~same)
    least = np.minimum.reduceat(doc, heads)
    copies = np.sort(order[doc > np.repeat(least, np.diff(np.append(heads, len(order))))])
    if len(copies):
        breaks = np.flatnonzero(np.diff(copies) != 1)
        for first, last in zip(copies[np.append(0, breaks + 1)].tolist(),
                               copies[np.append(breaks, len(copies) - 1)].tolist()):
            k = int(owner[first])
            yield k, first - int(begins[k]), last - int(begins[k]) + WINDOW_BYTES


def _contents(stretch: bytes) -> list[bytes]:
    return [stretch[k:k + WINDOW_BYTES] for k in range(len(stretch) - WINDOW_BYTES + 1)]


WINDOWS = Windows(WINDOW_BYTES, _window_anchors, lambda data, first, end: (first, end), _contents,
                  shared_spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``."""
    marked = mark_copies(docs)
    spans = materialize(repeated_spans(marked.filter("not copy"), WINDOWS).groupBy("doc_id", "text")
                        .agg(F.collect_list(F.struct("start", "end")).alias("spans")),
                        "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, copy in zip(*(batch.column(k) for k in (1, 2, 3))):
                data = (text.as_py() or "").encode("utf-8", "replace")
                found = [(s["start"], s["end"]) for s in spans.as_py() or ()]
                if copy.as_py() and len(data) >= WINDOW_BYTES:
                    found = [(0, len(data))]
                kept, done, runs = [], 0, 0
                for start, end in sorted(found):
                    if start > done or not runs:
                        kept.append(data[done:start])
                        runs += 1
                    done = max(done, end)
                kept = b"".join(kept) + data[done:]
                rows.append((len(data), len(data) - len(kept), runs, kept))
            sizes, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    check = F.shiftright(F.crc32(F.coalesce(marked["text"], F.lit(""))), 1).cast("int")
    return (marked.join(spans, (marked["doc_id"] == spans["doc_id"]) & (check == spans["text"]),
                        "left")
            .select(marked["doc_id"], marked["text"], spans["spans"], marked["copy"])
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without 50-byte strings that an earlier document holds."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
