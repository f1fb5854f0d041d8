"""Where texts may repeat each other: a sieve of fixed size before exact comparison.

A run of units (bytes or words) that two documents share has the same least hash among
its shorter runs in both.  These least hashes, the anchors, are few.  Every anchor sets
a bit, once or more than once over different documents; a window whose anchor was seen
only once cannot repeat and is never moved.  The sieve has a fixed size, so it can go to
every task; in a corpus too large for it more windows pass, and the comparison after it
stays exact.

An anchor that very many documents share would bring all of them to one task.  Windows
with such an anchor go by their own content instead, and each task sends a window on
only until a smaller document of its own has shown it.  Where an anchor turns out to hold
too much text only when its stretches meet, its windows take the same way from there.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.joins import broadcast_if_short
from postlens.sources.workspace import materialize

SIEVE_BITS = 29          # 2**29 bits, 64 MB
SHARD_BYTES = 1_500_000  # text compared together; of one anchor twice that
SAMPLED = 32             # one document in so many is searched for common anchors
COMMON_DOCS = 16         # documents of that sample that make an anchor common
MOST_COMMON = 100_000    # anchors treated as common, those in most documents first
_SEEN_PIECES = 200_000   # contents a task remembers, some 40 MB
_DIGEST_BYTES = 16       # fewer than any window has
_PARTS = 256             # the sieve is counted in so many parts
_PART_BITS = (1 << SIEVE_BITS) // _PARTS

# Without bytes: a span that is known to repeat.
_STRETCH = "anchor long, doc_id long, text int, at int, size int, bytes binary"
_NAMES = ["anchor", "doc_id", "text", "at", "size", "bytes"]
_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

_BASE = 0x9E3779B97F4A7C15                     # odd, so that it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of the hash base and its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    @staticmethod
    def _powers_of(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = (self._powers_of(x, size) for x in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def run_sums(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the units from each start to its end, wherever they stand."""
    up, down = _powers.get(len(units) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units * up[:-1], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each position on."""
    up, down = _powers.get(len(units) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units * up[:-1], dtype=np.uint64)))
    return mix((sums[length:] - sums[:-length]) * down[:len(sums) - length])


def window_anchors(units: np.ndarray, window: int, run: int) -> np.ndarray:
    """The least hash among the runs inside each window of ``window`` units."""
    least, covered, wanted = run_hashes(units, run), 1, window - run + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def byte_units(data: bytes) -> np.ndarray:
    """The bytes of ``data`` as numbers spread over 64 bits."""
    return _BYTES[np.frombuffer(data, np.uint8)]


def text_check(data: bytes) -> int:
    """Tells texts apart that share a document id."""
    return zlib.crc32(data) >> 1


def changes(values: np.ndarray) -> np.ndarray:
    """Positions where a new value starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _bit(anchors: np.ndarray) -> np.ndarray:
    return (anchors * _MIX >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and whether a smaller ``doc_id`` has the same text (``copy``)."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       docs["text"].cast("string").alias("text"))
    copied = materialize(
        rows.filter("doc_id is not null and text is not null")
        .groupBy(F.md5("text").alias("digest"))
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last").select("digest", "first"), "copied-texts")
    found = rows.join(broadcast_if_short(copied), F.md5(rows["text"]) == copied["digest"], "left")
    return found.select("doc_id", "text", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
                        .alias("copy"))


class Sieve:
    """Tells which anchors may occur in more than one document."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def passes(self, anchors: np.ndarray) -> np.ndarray:
        at = _bit(anchors)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def build_sieve(docs: DataFrame, anchors_of: Callable[[str], np.ndarray]) -> Sieve:
    """Count the anchors of all documents' ``text`` into a sieve."""
    def parts_of(once: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        rows = []
        for kind, at in ((False, once), (True, more)):
            edges = np.searchsorted(at, np.arange(_PARTS + 1) * _PART_BITS)
            low = (at % _PART_BITS).astype(np.uint32)
            rows += [(k, kind, low[i:j].tobytes()) for k, (i, j) in
                     enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if j > i]
        part, repeated, bits = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(repeated, pa.bool_()),
             pa.array(bits, pa.binary())], ["part", "repeated", "bits"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.unique(_bit(anchors_of(t.as_py()))) for t in batch.column(0) if t.as_py()]
            if seen:
                at, times = np.unique(np.concatenate(seen), return_counts=True)
                yield parts_of(at[times == 1], at[times > 1])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, repeated, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if part not in held:
                    held[part] = np.zeros(_PART_BITS, bool), np.zeros(_PART_BITS, bool)
                once, more = held[part]
                at = np.frombuffer(bits, np.uint32)
                more[at] |= True if repeated else once[at]
                once[at] = True
        for part, (_, more) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([True]),
                 pa.array([np.packbits(more, bitorder="little").tobytes()])],
                ["part", "repeated", "bits"])

    schema = "part int, repeated boolean, bits binary"
    merged = (docs.select(F.col("text").cast("string")).mapInArrow(count, schema)
              .repartition(_PARTS // 4, "part").mapInArrow(merge, schema))
    bits = np.zeros((1 << SIEVE_BITS) // 8, np.uint8)
    for row in merged.collect():               # _PARTS rows, 64 MB together
        start = row.part * _PART_BITS // 8
        bits[start:start + _PART_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return Sieve(bits)


def common_anchors(docs: DataFrame, anchors_of: Callable[[str], np.ndarray]) -> np.ndarray:
    """Anchors that very many documents share, in order, judged by a sample of ``docs``."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = np.unique(anchors_of(text.as_py() or ""))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["anchor"])

    rows = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
            .mapInArrow(anchors, "anchor long").groupBy("anchor").count()
            .filter(F.col("count") >= COMMON_DOCS)
            .orderBy(F.desc("count"), "anchor").limit(MOST_COMMON).collect())
    return np.sort(np.array([r.anchor for r in rows], np.int64).view(np.uint64))


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted ``listed``."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


class _Seen:
    """Contents a task has met, each with the least document that held it."""

    def __init__(self) -> None:
        self._least: dict[bytes, int] = {}

    def before(self, content: bytes, doc_id: int) -> bool:
        """Whether a smaller document held ``content``; from now on this one does."""
        least = self._least.get(content)
        if least is not None and least < doc_id:
            return True
        if len(self._least) >= _SEEN_PIECES:
            self._least.clear()
        self._least[content] = doc_id
        return False


@dataclass(frozen=True)
class Windows:
    """How a text is cut into windows of equal length.

    ``anchors`` gives the anchor of each window of a text; ``bounds`` the bytes from
    given first units to given last ones.  ``contents`` lists the windows of a stretch,
    equal ones as equal bytes.  ``shared`` finds, among stretches of text and their
    documents, the spans (stretch, first unit, end) that a smaller document holds too.
    """

    length: int
    anchors: Callable[[bytes], np.ndarray]
    bounds: Callable[[bytes, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    contents: Callable[[bytes], list[bytes]]
    shared: Callable[[np.ndarray, list[bytes]], Iterable[tuple[int, int, int]]]


def repeated_spans(docs: DataFrame, windows: Windows) -> DataFrame:
    """Spans to remove: ``doc_id``, ``text`` (its checksum), ``start`` and ``end`` in units.

    ``docs`` holds no whole copies (see :func:`mark_copies`).  Neighbouring windows
    with one anchor travel as one stretch, and all stretches of an anchor meet in one
    task, a bounded amount of text at a time.  Windows with a common anchor travel one by
    one as digests and meet their equals only; so do those of an anchor with too much text.
    """
    def text_anchors(text: str) -> np.ndarray:
        anchors = windows.anchors(text.encode("utf-8", "replace"))
        return anchors[changes(anchors)] if len(anchors) else anchors

    context = docs.sparkSession.sparkContext
    sieve = context.broadcast(build_sieve(docs, text_anchors))
    common = context.broadcast(common_anchors(docs, text_anchors))

    def single_windows(seen: _Seen, doc_id: int, at: int, size: int,
                       stretch: bytes) -> Iterator[tuple]:
        """Rows (anchor, at, size, bytes) of a stretch; without bytes what is known to repeat."""
        if seen.before(stretch, doc_id):
            yield doc_id, at, size, None           # any value that spreads the rows
            return
        begun = None                               # of windows in a row that repeat
        for k, content in enumerate(windows.contents(stretch), at):
            digest = hashlib.blake2b(content, digest_size=_DIGEST_BYTES).digest()
            if seen.before(digest, doc_id):
                begun = k if begun is None else begun
                continue
            if begun is not None:
                yield doc_id, begun, k - 1 - begun + windows.length, None
                begun = None
            yield int.from_bytes(digest[:8], "little", signed=True), k, windows.length, digest
        if begun is not None:
            yield doc_id, begun, at + size - begun, None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "replace")
                anchors = windows.anchors(data)
                if doc_id is None or not len(anchors):
                    continue
                starts = changes(anchors)
                ends = np.append(starts[1:], len(anchors)) + windows.length - 1
                may = sieve.value.passes(anchors[starts])
                starts, ends = starts[may], ends[may]
                if not len(starts):
                    continue
                low, high = windows.bounds(data, starts, ends)
                pieces = [data[i:j] for i, j in zip(low.tolist(), high.tolist())]
                keys, sizes = anchors[starts].view(np.int64), ends - starts
                shared = _among(anchors[starts], common.value)
                if shared.any():
                    rows = [row for k in np.flatnonzero(shared).tolist() for row in
                            single_windows(seen, doc_id, int(starts[k]), int(sizes[k]), pieces[k])]
                    own = np.flatnonzero(~shared)
                    more = [np.array(c, np.int64) for c in list(zip(*rows))[:3]]
                    keys, starts, sizes = (np.concatenate((c[own], m)) for c, m in
                                           zip((keys, starts, sizes), more))
                    pieces = [pieces[k] for k in own.tolist()] + [row[3] for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), doc_id, np.int64)),
                     pa.array(np.full(len(keys), text_check(data), np.int32)),
                     pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                     pa.array(pieces, pa.binary())], _NAMES)

    def spans(rows: pa.Table | pa.RecordBatch, k: np.ndarray, start: np.ndarray,
              end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(k), np.int64)), pa.array(rows["doc_id"].to_numpy()[k]),
             pa.array(rows["text"].to_numpy()[k]),
             pa.array((start + rows["at"].to_numpy()[k]).astype(np.int32)),
             pa.array((np.zeros(len(k), np.int64) + end - start).astype(np.int32)),
             pa.nulls(len(k), pa.binary())], _NAMES)

    def scattered(rows: pa.Table | pa.RecordBatch, seen: _Seen) -> pa.RecordBatch:
        """The windows of a crowded anchor one by one; rows come by document."""
        found = []
        for anchor, doc_id, text, at, size, piece in zip(*(c.to_pylist() for c in rows.columns)):
            if len(piece) > _DIGEST_BYTES:
                found += [(key, doc_id, text, start, length, digest) for key, start, length, digest
                          in single_windows(seen, doc_id, at, size, piece)]
            else:
                repeats = seen.before(piece, doc_id)
                found.append((anchor, doc_id, text, at, size, None if repeats else piece))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), _TYPES)], _NAMES)

    def spans_of(shard: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(shard)
        docs_of, sizes = table["doc_id"].to_numpy(), table["size"].to_numpy()
        # What a smaller document repeats as a whole need not be compared in parts.  Rows
        # come by document, so the first of equal stretches is the least document's.
        codes = table["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
        least = docs_of[changes(np.maximum.accumulate(codes))]
        repeated = docs_of > least[codes]
        whole = np.flatnonzero(repeated)
        long = pa.compute.binary_length(table["bytes"]).to_numpy() > _DIGEST_BYTES
        left = np.flatnonzero(~repeated & long)
        parts = []
        if len(left):
            # A stretch left alone with its anchor has nothing to share.
            heads = changes(table["anchor"].to_numpy()[left])
            counts = np.diff(np.append(heads, len(left)))
            left = left[np.repeat(counts > 1, counts)]
        if len(left):
            parts = list(windows.shared(docs_of[left], table["bytes"].take(left).to_pylist()))
        k, start, end = np.array(parts, np.int64).reshape(-1, 3).T
        return spans(table, np.concatenate((whole, left[k])),
                     np.concatenate((np.zeros(len(whole), np.int64), start)),
                     np.concatenate((sizes[whole], end)))

    def compare(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
        shard: list[pa.RecordBatch] = []
        held, last, crowded, seen = 0, None, None, _Seen()
        for batch in batches:                      # sorted by anchor and document
            known = batch.filter(batch["bytes"].is_null())
            if len(known):
                yield spans(known, np.arange(len(known)), 0, known["size"].to_numpy())
                batch = batch.filter(batch["bytes"].is_valid())
            if crowded is not None and len(batch):
                end = int(np.searchsorted(batch["anchor"].to_numpy(), crowded, "right"))
                if end:
                    yield scattered(batch.slice(0, end), seen)
                    batch = batch.slice(end)
            if not len(batch):
                continue
            anchors = batch["anchor"].to_numpy()
            sizes = np.cumsum(pa.compute.binary_length(batch["bytes"]).to_numpy())
            begun = 0
            for at in changes(anchors).tolist():
                if held + (sizes[at - 1] if at else 0) >= SHARD_BYTES and anchors[at] != last:
                    shard.append(batch.slice(begun, at - begun))
                    yield spans_of(shard)
                    shard, begun = [], at
                    held = -(int(sizes[at - 1]) if at else 0)
                last = anchors[at]
            shard.append(batch.slice(begun))
            held += int(sizes[-1])
            if split and held >= 2 * SHARD_BYTES:  # most of it the last anchor's
                table = pa.Table.from_batches(shard)
                begun = int(np.searchsorted(table["anchor"].to_numpy(), last))
                if begun:
                    yield spans_of(table.slice(0, begun).to_batches())
                yield scattered(table.slice(begun), seen)
                shard, held, crowded = [], 0, last
        if held:
            yield spans_of(shard)

    def met(stretches: DataFrame, split: bool) -> DataFrame:
        return (stretches.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                .mapInArrow(lambda batches: compare(batches, split), _STRETCH))

    first = materialize(met(docs.select("doc_id", "text").mapInArrow(cut, _STRETCH), True),
                        "compared-stretches")
    # A crowded anchor's windows were in one task, so few copies of each are left to meet.
    rest = met(first.filter("bytes is not null"), False)
    return first.filter("bytes is null").union(rest).select(
        "doc_id", "text", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))


