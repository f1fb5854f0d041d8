"""The whole preparation of a small corpus, from raw documents to packed pieces."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD_ROWS, documents, words

ENGLISH = ["the cat sat on the mat", "we went to the shop and back", "where is the old house"]
GERMAN = ["der hund und die katze", "wir gehen heute nach hause", "das alte haus steht dort"]


def text(seed, phrases):
    """An invented text whose words mostly belong to one language."""
    return " ".join(f"{phrases[(seed * 7 + k) % 3]} {words(seed * 100 + k, 1, 9999)}" for k in range(12))


def packed(spark, path):
    """Ids of the documents among the packed pieces."""
    return {r.doc_id for r in corpus_pipeline.run(spark, str(path)).collect()}


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rows = [(k, text(k, ENGLISH), "en", "web") for k in range(40)]
    rows += [(k, text(k, GERMAN), "de", "web") for k in range(40, 80)]
    rows += [(100, text(1, ENGLISH), None, "web"), (101, text(41, GERMAN), None, "web")]  # copies
    rows += [(200, None, "en", "web"), (201, "½ 12 !", "en", "web")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    kept = packed(spark, tmp_path)
    assert kept == {*range(80), 100, 101} - {1, 41}
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ("de",))
    german = packed(spark, tmp_path)
    assert german == {*range(40, 80), 101} - {41}


def test_odd_and_empty_tables(spark, tmp_path):
    documents(spark, ODD_ROWS).write.parquet(str(tmp_path / "odd/documents.parquet"))
    kept = packed(spark, tmp_path / "odd")
    assert kept <= {4, 5, 7, 8, 9, None} and not kept & {1, 2, 3}
    documents(spark, []).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert packed(spark, tmp_path / "none") == set()
