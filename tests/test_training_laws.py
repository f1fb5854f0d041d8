"""Laws the model jobs must obey on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import models as model_ops
from postlens.plans import corpus, dashboard, training
from tests.conftest import sf_dir

SF = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return sf_dir(SF)


@pytest.fixture(scope="module")
def labelled_count(spark, folder):
    return corpus.label_posts(spark, folder).count()


@pytest.fixture(scope="module")
def trained(spark, folder):
    return training.train_models(spark, folder)


def test_training_sees_the_corpus_as_it_is(spark, folder, tmp_path):
    """Rows added to the corpus count in the next run of the same session."""
    path = str(tmp_path / "training_posts.parquet")
    docs = spark.read.parquet(f"{folder}/training_posts.parquet").limit(100).collect()
    schema = "doc_id long, clean_text string, category string"

    def usable_and_seen():
        r = training.train_sentiment_models(spark, str(tmp_path)).first()
        return training.usable(spark, str(tmp_path)).count(), r.n_train + r.n_test

    spark.createDataFrame(docs, schema).write.parquet(path)
    before = usable_and_seen()
    more = [(10**9 + i, f"a good day number {i}", "positive") for i in range(40)]
    spark.createDataFrame(more, schema).write.mode("append").parquet(path)
    after = usable_and_seen()
    assert before[0] == before[1] and after == (before[0] + 40, before[0] + 40)


def test_train_scores(spark, folder, trained):
    rows = {r.model: r for r in
            training.train_sentiment_models(spark, folder, trained=trained).collect()}
    usable = training.usable(spark, folder).count()
    assert set(rows) == {"logistic_regression", "naive_bayes"}
    for r in rows.values():
        assert r.n_train + r.n_test == usable
        assert 0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1
    cells = training.heldout_confusion(spark, folder, trained=trained).collect()
    for model, r in rows.items():
        mine = [c for c in cells if c.model == model]
        assert sum(c.n for c in mine) == r.n_test
        diag = sum(c.n for c in mine if c.actual == c.predicted)
        assert diag / r.n_test == pytest.approx(r.accuracy)
    held = training.heldout_predictions(spark, folder, trained=trained).collect()
    ids = {m: sorted(r.doc_id for r in held if r.model == m) for m in rows}
    sides = training.split_train_test(spark, folder).filter("side = 'test'").collect()
    assert ids["naive_bayes"] == ids["logistic_regression"] == sorted(r.doc_id for r in sides)
    for r in held:
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.predicted == r.labels[r.probability.index(max(r.probability))]
    for model, r in rows.items():
        assert sum(h.predicted == h.category for h in held if h.model == model) / r.n_test \
            == pytest.approx(r.accuracy)


def test_split_shares_text_sides(spark, folder):
    sides = training.split_train_test(spark, folder)
    docs = training.usable(spark, folder).join(sides, "doc_id")
    mixed = docs.groupBy("clean_text").agg(F.countDistinct("side").alias("k")).filter("k > 1")
    assert mixed.count() == 0


def test_logistic_history(spark, folder, trained):
    hist = [r.loss for r in training.train_logistic(spark, folder, trained=trained).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 21
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_predictions_obey_laws(spark, folder, labelled_count, trained):
    lr = training.predict_logistic(spark, folder, trained=trained).collect()
    assert len(lr) == labelled_count
    for r in lr:
        probs = [r.p_positive, r.p_negative, r.p_neutral]
        assert sum(probs) == pytest.approx(1.0, abs=1e-9)
        assert r.predicted == ["positive", "negative", "neutral"][probs.index(max(probs))]
    nb = training.predict_naive_bayes(spark, folder).collect()
    assert len(nb) == labelled_count and all(0 < r.probability <= 1 for r in nb)


def test_audit_laws(spark, folder, labelled_count, trained):
    cells = training.score_and_audit(spark, folder, trained=trained).collect()
    assert len(cells) == 18
    for model in ("logistic_regression", "naive_bayes"):
        assert sum(c.n for c in cells if c.model == model) == labelled_count
    off = sum(c.n for c in cells if c.model == "logistic_regression" and c.actual != c.predicted)
    disagreements = training.audit_disagreements(spark, folder, trained=trained).collect()
    assert len(disagreements) == off
    assert all(r.predicted != r.category for r in disagreements)
    fpr = training.model_false_positive_rates(spark, folder, trained=trained).collect()
    assert len(fpr) == 6 and all(r.fpr is None or 0 <= r.fpr <= 1 for r in fpr)
    agreement = training.model_agreement(spark, folder, trained=trained).collect()
    assert len(agreement) == 9 and sum(r.n for r in agreement) == labelled_count


def test_export_and_reload(spark, folder, labelled_count, trained):
    rows = training.export_predictions(spark, folder, trained=trained).collect()
    assert len(rows) == 2 * labelled_count
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.predicted == r.labels[r.probability.index(max(r.probability))]
    csv_rows = training.export_predictions(spark, folder, fmt="csv",
                                             trained=trained).collect()
    assert sorted(map(tuple, csv_rows), key=repr) == sorted(map(tuple, rows), key=repr)
    saved = training.save_and_reload_model(spark, folder, trained=trained).collect()
    assert all(r.n_rows == r.n_equal == labelled_count for r in saved)


def test_topic_report_and_preview(spark, folder):
    shares = dashboard.topic_report(spark, folder).collect()
    assert sorted(r.category for r in shares) == ["negative", "neutral", "positive"]
    capped = dashboard.capped_labelled(spark, folder).count()
    assert sum(r.n for r in shares) == capped
    preview = dashboard.report_preview(spark, folder).collect()
    assert len(preview) == min(10, capped)
    assert [r.post_id for r in preview] == sorted(r.post_id for r in preview)
    with pytest.raises(ValueError):
        dashboard.topic_report(spark, folder, "!!!")


def test_report_tables_agree(spark, folder, trained):
    report = dashboard.build_topic_report(spark, folder, trained=trained)
    posts = dashboard.report_predictions(spark, folder, trained=trained).collect()
    assert sorted(map(tuple, report.posts.collect())) == sorted(map(tuple, posts))
    assert [r.position for r in sorted(posts)] == list(range(1, len(posts) + 1))
    by_class = Counter(r.predicted for r in posts)
    assert {r.category: r.n for r in report.shares.collect()} == {
        c: by_class[c] for c in ("positive", "negative", "neutral")}
    assert sorted(r.post_id for r in report.preview.collect()) == sorted(
        r.post_id for r in posts)[:10]
    terms = report.top_terms.collect()
    assert sorted(map(tuple, terms)) == sorted(map(tuple, dashboard.report_clouds(
        spark, folder, trained=trained).collect()))
    assert all(r.weight == 1 for r in terms if r.rank == 1)
    stops = {r.term for r in spark.read.parquet(f"{folder}/stop_terms.parquet").collect()}
    counted = Counter(w for r in posts for w in r.tokens
                      if w not in stops | {"spark", "https", "co", "amp"} and not w.isdigit())
    assert sum(r.n for r in terms if r.scope == "all") == sum(counted.values()) or len(counted) > 800


def test_originals_sum_to_the_topic_shares(spark, folder):
    rows = corpus.topic_originals(spark, folder).collect()
    shares = {r.category: r.n for r in corpus.topic_lexicon_shares(spark, folder).collect()}
    for category, n in shares.items():
        assert sum(r[f"n_{category}"] for r in rows) == n
    assert all(1 <= r.n_authors <= r.n_posts == r.n_positive + r.n_negative + r.n_neutral
               for r in rows)
    assert sum(r.pct for r in rows) == pytest.approx(100)


def test_approximate_shares_are_repeatable(spark, folder):
    a = dashboard.approx_class_shares(spark, folder, fraction=0.5, seed=3).collect()
    b = dashboard.approx_class_shares(spark, folder, fraction=0.5, seed=3).collect()
    assert a == b and len(a) == 3


def test_reloaded_models_are_compared_on_the_same_row(spark, folder, trained, labelled_count):
    compared = training.save_and_reload_model(spark, folder, trained=trained)
    assert "Join" not in compared._jdf.queryExecution().executedPlan().toString()
    assert {r.model: (r.n_rows, r.n_equal) for r in compared.collect()} == {
        m: (labelled_count, labelled_count) for m in model_ops.MODEL_NAMES}
