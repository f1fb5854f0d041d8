"""Exact copies against grouping by the whole text."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from postlens.llm import exact_dedup
from tests.llm.rows import ODD_ROWS, documents, words


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep,
                    hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def test_groups_equal_grouping_by_text(spark):
    long = words(1, 3000)
    rows = [*ODD_ROWS, (20, long), (21, long + "."), (22, long), (23, long[:-1]), (24, "a. b"),
            (25, "a.  b"), (26, "a. b"), (27, long)]
    got = exact_dedup.exact_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_chunks_give_the_text_back(spark):
    texts = [words(2, 4000).replace("w7", ".\n"), "x" * 50_000, "é. " * 900, "😀" * 9000]
    chunks = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", exact_dedup._chunks(F.col("text")).alias("chunks"))
    for row in chunks.collect():
        assert "".join(row.chunks) == row.text and max(map(len, row.chunks)) <= 2 * 8194


def test_identifiers_that_collide_are_replaced(spark):
    def weak(chunk, salt):
        return F.array(F.length(chunk).cast("long")) if salt == 0 else \
            exact_dedup.chunk_identifier(chunk, salt)

    rows = [(1, "ab"), (2, "cd"), (3, "ab")]
    docs = documents(spark, rows)
    assert exact_dedup.verified_salt(docs, weak) == 1
    assert sorted(map(tuple, exact_dedup.exact_groups(docs, weak).collect())) == expected(rows)


def test_dropping_copies_keeps_columns_and_the_largest_id(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_groups(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0
