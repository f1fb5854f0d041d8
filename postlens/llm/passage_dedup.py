"""Repeated passages of words, as paths of a De Bruijn graph over the corpus.

A window of 13 words is an edge of the graph.  Edges that lie in one document only are
sifted out before anything is moved, and neighbouring edges travel together as one
stretch of text (see ``repeats``).  Where the stretches of an anchor meet, each edge is
led back to the least document that holds it, its source, and its words are compared
with those at the source's coordinates.  Edges that follow one another compact into one
path, a long repeated span, whose words are removed.

Defined results: a null or blank text has no words.  A document without ``doc_id``
neither loses words nor makes others lose them.  Rows that repeat a ``doc_id`` never
take words from each other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.repeats import (
    Windows, byte_units, changes, mark_copies, mix, repeated_spans, run_hashes, window_anchors,
)
from postlens.sources.workspace import materialize

WINDOW_WORDS = 13
ANCHOR_WORDS = 5

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``data``, parted by ASCII white space."""
    space = np.concatenate(([True], _SPACE[np.frombuffer(data, np.uint8)], [True]))
    return np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])


def word_units(data: bytes) -> np.ndarray:
    """One hash per word of ``data``."""
    return _hashes_between(byte_units(data), *word_bounds(data))


def _hashes_between(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # A word's hash sums those of its bytes, each mixed with its place in the word.
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    placed = mix(units[np.repeat(starts, lengths) + inside] + inside.astype(np.uint64))
    return mix(np.add.reduceat(placed, np.cumsum(lengths) - lengths))


def _window_anchors(data: bytes) -> np.ndarray:
    words = word_units(data)
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64)
    return window_anchors(words, WINDOW_WORDS, ANCHOR_WORDS)


def _stretch_bounds(data: bytes, first: np.ndarray,
                    end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_bounds(data)
    return starts[first], ends[end - 1]


def _contents(stretch: bytes) -> list[bytes]:
    words = stretch.split()
    return [b" ".join(words[k:k + WINDOW_WORDS]) for k in range(len(words) - WINDOW_WORDS + 1)]


def shared_spans(docs: np.ndarray, stretches: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Paths (stretch, first word, end) of edges that a smaller document holds too."""
    begins = np.cumsum([0] + [len(s) + 1 for s in stretches[:-1]])
    text = b"\n".join(stretches)
    words = word_units(text)
    owner = np.searchsorted(begins, word_bounds(text)[0], "right") - 1
    first_word = np.searchsorted(owner, np.arange(len(stretches)))
    last = WINDOW_WORDS - 1
    edges = np.flatnonzero(owner[last:] == owner[:len(owner) - last])
    hashes, doc = run_hashes(words, WINDOW_WORDS)[edges], docs[owner[edges]]
    order = np.lexsort((doc, hashes))
    heads = changes(hashes[order])
    source = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    repeated = doc[order] > doc[source]
    at, source = edges[order[repeated]], edges[source[repeated]]
    for k in range(WINDOW_WORDS):
        same = words[at + k] == words[source + k]
        at, source = at[same], source[same]
    at = np.sort(at)
    if len(at):
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0))
        for low, high in zip(at[np.append(0, breaks + 1)].tolist(),
                             at[np.append(breaks, len(at) - 1)].tolist()):
            k = int(owner[low])
            yield k, low - int(first_word[k]), high - int(first_word[k]) + WINDOW_WORDS


WINDOWS = Windows(WINDOW_WORDS, _window_anchors, _stretch_bounds, _contents, shared_spans)


def remove_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text."""
    marked = mark_copies(docs)
    paths = materialize(repeated_spans(marked.filter("not copy"), WINDOWS)
                        .groupBy("doc_id", "text")
                        .agg(F.collect_list(F.struct("start", "end")).alias("paths")), "paths")

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found, copy in zip(*(batch.column(k) for k in (1, 2, 3))):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                counts.append(len(words))
                if copy.as_py():
                    words = words if len(words) < WINDOW_WORDS else []
                elif found.is_valid:
                    left, done = [], 0
                    for path in sorted((s["start"], s["end"]) for s in found.as_py()):
                        left += words[done:path[0]]
                        done = max(done, path[1])
                    words = left + words[done:]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    check = F.shiftright(F.crc32(F.coalesce(marked["text"], F.lit(""))), 1).cast("int")
    return (marked.join(paths, (marked["doc_id"] == paths["doc_id"]) & (check == paths["text"]),
                        "left")
            .select(marked["doc_id"], marked["text"], paths["paths"], marked["copy"])
            .mapInArrow(compact, "doc_id long, n_words long, n_removed long, kept string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without passages that an earlier document holds."""
    kept = remove_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
