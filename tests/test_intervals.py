"""Score intervals against known ones, and their values against the training report."""

from __future__ import annotations

import math

import pytest

from postlens.plans import intervals, training
from tests.conftest import sf_dir, sorted_rows

SCHEMA = "clean_text string, category string, logistic_regression string, naive_bayes string"


def test_interval_of_a_known_share(spark):
    """2,000 texts of which one model gets 80 % right and the other 60 %."""
    rows = [(f"t{k}", "a", "a" if k % 5 else "b", "a" if k % 5 < 3 else "b") for k in range(2000)]
    got = {(r.metric, r.subject): r for r in
           intervals.score_intervals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 6
    for subject, share in (("logistic_regression", 0.8), ("naive_bayes", 0.6)):
        row, reach = got["accuracy", subject], 1.96 * math.sqrt(share * (1 - share) / 2000)
        assert row.value == pytest.approx(share)
        assert row.low == pytest.approx(share - reach, abs=0.005)
        assert row.high == pytest.approx(share + reach, abs=0.005)
    assert got["accuracy", "difference"].value == pytest.approx(0.2)
    again = intervals.score_intervals(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    assert sorted_rows(again.collect()) == sorted_rows(got.values())


def test_documents_of_one_text_are_drawn_together(spark):
    """Ten copies of each text leave the interval as wide as without them."""
    rows = [(f"t{k}", "a", "a" if k % 2 else "b", "a") for k in range(1000)]
    one, ten = (next(r for r in intervals.score_intervals(spark.createDataFrame(x, SCHEMA)).collect()
                     if r[:2] == ("accuracy", "logistic_regression")) for x in (rows, rows * 10))
    assert ten.high - ten.low == pytest.approx(one.high - one.low, abs=0.005)


def test_values_equal_the_training_report(spark):
    folder = sf_dir("sf0.001")
    trained = training.train_models(spark, folder)
    report = {r.model: r for r in training.train_sentiment_models(spark, folder, trained=trained).collect()}
    for r in intervals.heldout_score_intervals(spark, folder, trained=trained).collect():
        assert r.low <= r.high
        if r.subject in report:
            assert r.value == pytest.approx(report[r.subject][r.metric], abs=1e-6)


def test_without_documents_scores_are_null(spark):
    got = intervals.score_intervals(spark.createDataFrame([], SCHEMA)).collect()
    assert len(got) == 6 and all(r.value is None and r.low is None for r in got)
