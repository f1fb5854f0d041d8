"""Every job with an SQL statement of its result gives the same rows in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from postlens.operators import lexicon, terms
from postlens.plans import corpus, reports, training, vocabulary
from postlens.plans.oracle_sql import ORACLES
from tests.conftest import sf_dir, sorted_rows

JOBS = {
    "current_posts": corpus.current_posts,
    "resolve_reposts": corpus.resolve_reposts,
    "clean_post_text": corpus.clean_post_text,
    "search_posts": corpus.search_posts,
    "latest_posts": corpus.latest_posts,
    "label_posts": corpus.label_posts,
    "label_stage_counts": corpus.label_stage_counts,
    "class_shares": corpus.class_shares,
    "topic_lexicon_shares": corpus.topic_lexicon_shares,
    "daily_topic_shares": corpus.daily_topic_shares,
    "quarantine_posts": corpus.quarantine_posts,
    "validate_lexicon": corpus.validate_lexicon,
    "tokenize_text": corpus.tokenize_text,
    "score_polarity": corpus.score_polarity,
    "index_labels": training.index_labels,
    "lexicon_coverage": corpus.lexicon_coverage,
    "remove_stop_terms": reports.remove_stop_terms,
    "remove_noise_terms": reports.remove_noise_terms,
    "term_counts": reports.term_counts,
    "class_term_counts": reports.class_term_counts,
    "topic_term_trends": reports.topic_term_trends,
    "fold_plurals": reports.fold_plurals,
    "top_terms": reports.top_terms,
    "collocations": reports.collocations,
    "class_collocations": reports.class_collocations,
    "parse_topic_requests": reports.parse_topic_requests,
    "request_shares": reports.request_shares,
    "request_top_terms": reports.request_top_terms,
    "topic_share_matrix": reports.topic_share_matrix,
    "lexicon_label_confusion": training.lexicon_label_confusion,
    "lexicon_label_f1": training.lexicon_label_f1,
    "lexicon_label_fpr": training.lexicon_label_fpr,
    "review_lexicon": vocabulary.review_lexicon,
    "emerging_phrases": vocabulary.emerging_phrases,
}

TABLES = ("posts", "training_posts", "topic_requests", "lexicon", "stop_terms")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, scale):
    folder = sf_dir(scale)
    result = duck(folder).execute(ORACLES[name])
    expected_cols = [c[0] for c in result.description]
    expected = sorted_rows(result.fetchall())
    df = JOBS[name](spark, folder)
    assert df.columns == expected_cols
    assert sorted_rows(df.collect()) == expected


@pytest.mark.parametrize("name", ["term_counts", "request_top_terms", "score_polarity"])
def test_long_word_lists_give_the_same_rows(spark, name, monkeypatch):
    """Lists too long to inline are joined instead."""
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_TERMS", 10)
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 10)
    folder = sf_dir("odd")
    expected = sorted_rows(duck(folder).execute(ORACLES[name]).fetchall())
    assert sorted_rows(JOBS[name](spark, folder).collect()) == expected
