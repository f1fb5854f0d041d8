"""Removal of repeated passages and byte strings against remembering every window."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from postlens.llm import passage_dedup, repeats, substring_dedup
from postlens.llm.suffix_array import suffix_array
from tests.llm.rows import ODD_ROWS, documents, words


def covered(units, width, doc_id, first):
    """Units inside a window that a smaller document holds; documents come in order."""
    flags = [False] * len(units)
    for k in range(len(units) - width + 1):
        if first.setdefault(tuple(units[k:k + width]), doc_id) < doc_id:
            flags[k:k + width] = [True] * width
    return flags


def rows_with_shared_passages():
    shared = [words(200 + k, 12 + k) for k in range(8)]
    rows = [(k, f"{words(k, 30)} {shared[k % 8]} {words(1000 + k, k % 40)} {shared[k * 3 % 8]}")
            for k in range(60)]
    rows += [(70, rows[3][1]), (71, rows[3][1] + "é"), (72, "é" * 40), (73, "aé" + "é" * 40),
             (74, "ab " * 60), (75, "ab " * 60 + "c")]
    return rows + [(100 + k, t) for k, (i, t) in enumerate(ODD_ROWS) if i != 7]


def test_passages(spark):
    rows, first = rows_with_shared_passages(), {}
    got = {r.doc_id: r for r in passage_dedup.remove_passages(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = covered(found, 13, doc_id, first)
        kept = " ".join(w for w, g in zip(found, gone) if not g)
        assert tuple(got[doc_id]) == (doc_id, len(found), sum(gone), kept)


def test_byte_strings(spark):
    rows, first = rows_with_shared_passages(), {}
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = covered(data, 50, doc_id, first)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[doc_id].n_bytes, got[doc_id].n_removed, got[doc_id].n_spans) == (
            len(data), sum(gone), spans)
        assert bytes(got[doc_id].kept) == kept


def test_rows_without_or_with_the_same_id_take_nothing(spark):
    text = words(1, 50)
    docs = documents(spark, [(5, text), (5, text), (None, text), (5, text + " x")])
    assert {r.n_removed for r in passage_dedup.remove_passages(docs).collect()} == {0}
    assert {r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {0}


def test_suffix_arrays_are_sorted():
    draw = np.random.default_rng(1)
    for size, letters in ((1, 2), (2, 1), (60, 1), (500, 2), (2000, 3), (3000, 250)):
        text = draw.integers(0, letters, size).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, size + 1).tolist() == sorted(range(size), key=lambda k: data[k:])


def test_small_shards_find_the_same(spark, monkeypatch):
    docs = documents(spark, rows_with_shared_passages())
    whole = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)
    stretches = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()}
    assert stretches == whole


@pytest.mark.parametrize("job", [passage_dedup, substring_dedup])
def test_a_passage_in_very_many_documents_does_not_meet_in_one_task(spark, monkeypatch, job):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)
    shared, width = words(1, 40), job.WINDOWS.length
    rows = [(k, f"{words(2 * k + 10, 20, 10**6)} {shared} {words(2 * k + 11, 20, 10**6)}")
            for k in range(1500)]

    def few_at_once(docs, stretches):
        assert len(stretches) < len(rows) / 2
        return job.WINDOWS.shared(docs, stretches)

    found = repeats.repeated_spans(documents(spark, rows).repartition(4),
                                   replace(job.WINDOWS, shared=few_at_once)).collect()
    spans, first = defaultdict(set), {}
    for r in found:
        spans[r.doc_id].update(range(r.start, r.end))
    for doc_id, text in rows:
        gone = covered(text.split() if job is passage_dedup else text.encode(), width, doc_id, first)
        assert spans[doc_id] == {k for k, g in enumerate(gone) if g}


@pytest.mark.parametrize("job", [passage_dedup, substring_dedup])
def test_anchors_with_too_much_text_are_split_where_they_meet(spark, monkeypatch, job):
    monkeypatch.setattr(repeats, "MOST_COMMON", 0)       # none is known beforehand
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(repeats, "_SEEN_PIECES", 50)
    shared, width = words(1, 40), job.WINDOWS.length
    rows = [(k, f"{words(2 * k + 10, 20, 10**6)} {shared} {words(2 * k + 11, 20, 10**6)}")
            for k in range(400)]

    def bounded(docs, stretches):
        assert sum(map(len, stretches)) < 10_000         # an anchor's stretches: 20,000 and more
        return job.WINDOWS.shared(docs, stretches)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        found = repeats.repeated_spans(documents(spark, rows), replace(job.WINDOWS, shared=bounded)) \
            .collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spans, first = defaultdict(set), {}
    for r in found:
        spans[r.doc_id].update(range(r.start, r.end))
    for doc_id, text in rows:
        gone = covered(text.split() if job is passage_dedup else text.encode(), width, doc_id, first)
        assert spans[doc_id] == {k for k, g in enumerate(gone) if g}


def test_empty_table(spark):
    assert passage_dedup.remove_passages(documents(spark, [])).count() == 0
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0
