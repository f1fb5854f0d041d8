"""Cross-parsing, and held-out accuracy on the documents table."""

from __future__ import annotations

from postlens.llm import language_id
from tests.conftest import sf_dir
from tests.llm.rows import ODD_ROWS, documents


def phrases_by_hand(text, sample):
    """Greedy longest phrases of ``text`` that occur in ``sample``, ended by each block."""
    ends = 0
    for at in range(0, len(text), language_id.BLOCK):
        phrase = b""
        for byte in text[at:at + language_id.BLOCK]:
            phrase += bytes([byte])
            if phrase not in sample:
                ends += 1
                phrase = bytes([byte]) if byte in sample else b""
    return ends


def test_parsing_counts_longest_phrases():
    samples = {"aa": ["the cat sat on the mat", "then they sat"], "bb": ["der hund und die katze"]}
    parser = language_id.build_parser(samples)
    texts = [language_id.normalise(t) for t in
             ("The mat sat on the hund", "die katze!! und 7 the", "žluťoučký kůň", "a" * 2000)]
    bits = language_id.phrase_bits(parser, texts)
    for row, text in enumerate(texts):
        for k, parts in enumerate(samples.values()):
            sample = b"".join(map(language_id.normalise, parts))
            expected = phrases_by_hand(text, sample) * parser.bits_per_phrase[k] / len(text)
            assert abs(bits[row, k] - expected) < 1e-9


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    found = language_id.document_languages(spark, sf_dir("sf0.01"))
    judged = found.filter("held_out").join(docs.filter("lang is not null"), "doc_id").collect()
    right = sum(r.lang_pred == r.lang for r in judged)
    assert len(judged) > 100 and right >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in judged)


def test_numbers_in_circles_or_raised_are_not_letters():
    parser = language_id.build_parser({"en": ["the cat sat on the mat"]})
    assert language_id.predict(parser, ["²", "½ ①", "x²", "字"])[0] == ["und", "und", "en", "en"]


def test_unwanted_languages_go_and_missing_labels_are_filled(spark):
    rows = [(k, "the cat sat on the mat", "en") for k in range(20)]
    rows += [(k, "der hund und die katze", "de") for k in range(20, 40)]
    docs = documents(spark, rows + [(50, "the mat and the cat"), (51, "die katze und der hund")])
    kept = language_id.keep_languages(docs, ["de"]).collect()
    assert {r.doc_id for r in kept} == {*range(20, 40), 51} and {r.lang for r in kept} == {"de"}
    every = {r.doc_id: r.lang for r in language_id.keep_languages(docs).collect()}
    assert len(every) == 42 and (every[50], every[51]) == ("en", "de")


def test_odd_rows_and_tables_without_labels(spark):
    rows = [(20 + k, "the cat sat on the mat", "en") for k in range(9)] + ODD_ROWS
    docs = documents(spark, rows)
    parser = language_id.learn_from_documents(docs)
    got = language_id.predicted_languages(docs, parser).collect()
    assert len(got) == len(rows)
    assert {r.lang_pred for r in got if r.doc_id in (1, 2, 3)} == {"und"}
    assert {r.lang_pred for r in got if r.doc_id == 4} == {"en"}
    kept = language_id.keep_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    unlabelled = documents(spark, ODD_ROWS)
    parser = language_id.learn_from_documents(unlabelled)
    assert {r.lang_pred for r in
            language_id.predicted_languages(unlabelled, parser).collect()} == {"und"}
    kept = language_id.keep_languages(unlabelled)
    assert kept.count() == len(ODD_ROWS) - 3 and kept.filter("doc_id in (1, 2, 3)").count() == 0
    assert language_id.keep_languages(documents(spark, [])).count() == 0
