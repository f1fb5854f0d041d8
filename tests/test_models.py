"""Hashing, IDF, label order, the split and the classifiers on small corpora."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postlens.operators import features as feat
from postlens.operators import models as model_ops

# A made-up five-document corpus.
ROWS = [(1, "good day", "positive"), (2, "good good spark", "positive"), (3, "good", "positive"),
        (4, "bad day", "negative"), (5, "a day", "neutral")]
SCHEMA = "doc_id long, clean_text string, category string"


def test_bucket_function(spark):
    docs = spark.createDataFrame([(1, "good day bad spark a good")], "doc_id long, clean_text string")
    got = {r.bucket: r.tf for r in feat.hashed_counts(docs).collect()}
    assert got == {113432: 2, 254061: 1, 145380: 1, 173558: 1, 107107: 1}


def test_label_order_and_usable_documents(spark):
    # made-up dirty rows: a copy, a null text, an empty text, a null category
    dirty = ROWS + [(1, "good day", "positive"), (6, None, "neutral"), (7, "", "neutral"),
                    (8, "x", None)]
    docs = feat.usable_documents(spark.createDataFrame(dirty, SCHEMA))
    assert docs.count() == 5
    got = {r.category: (r.n, r.label) for r in feat.index_labels(docs).collect()}
    assert got == {"positive": (3, 0.0), "negative": (1, 1.0), "neutral": (1, 2.0)}


def test_split_depends_only_on_text_and_seed(spark):
    texts = [(i, f"text {i % 500}") for i in range(3000)]
    df = spark.createDataFrame(texts, "doc_id long, clean_text string")
    side = feat.split_side(F.col("clean_text"), 7)
    a = {r.doc_id: r.s for r in df.select("doc_id", side.alias("s")).collect()}
    b = {r.doc_id: r.s for r in df.repartition(7).select("doc_id", side.alias("s")).collect()}
    assert a == b
    by_text = {}
    for i, t in texts:
        by_text.setdefault(t, set()).add(a[i])
    assert all(len(s) == 1 for s in by_text.values())
    other = {r.doc_id: r.s for r in
             df.select("doc_id", feat.split_side(F.col("clean_text"), 8).alias("s")).collect()}
    assert other != a
    share = sum(1 for s in by_text.values() if "test" in s) / len(by_text)
    assert 0.05 < share < 0.15


@pytest.fixture(scope="module")
def fitted(spark):
    train = spark.createDataFrame(ROWS * 3, SCHEMA)
    return model_ops.fit_models(train)


def test_naive_bayes_priors_and_idf(fitted):
    nb = fitted.models[model_ops.NAIVE_BAYES]
    assert model_ops.model_labels(nb) == ["positive", "negative", "neutral"]
    pi = nb.stages[-1].pi.toArray()
    assert pi == pytest.approx([math.log(10 / 18), math.log(4 / 18), math.log(4 / 18)])
    idf = nb.stages[2].idf.toArray()
    assert idf[113432] == pytest.approx(math.log(16 / 10))
    assert idf[145380] == pytest.approx(math.log(16 / 4))


def test_predict_decodes_labels_and_reloads(spark, fitted, tmp_path):
    posts = spark.createDataFrame([(1, "good good"), (2, "bad day"), (3, "unseen words")],
                                  "post_id long, clean_text string")
    for name, model in fitted.models.items():
        pred = model_ops.predict(model, posts).orderBy("post_id").collect()
        assert pred[0].predicted == "positive"
        for r in pred:
            assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
            assert r.predicted == r.labels[r.probability.index(max(r.probability))]
        path = str(tmp_path / name)
        model_ops.save_model(model, path)
        model_ops.save_model(model, path, replace=True)
        again = model_ops.predict(model_ops.load_model(path), posts).orderBy("post_id").collect()
        assert again == pred


def test_compact_logistic_regression_predicts_the_same_with_fewer_weights(spark):
    train = spark.createDataFrame(ROWS * 3, SCHEMA)
    settings = {"logistic": model_ops.logistic_regression(0.1), "bayes": model_ops.naive_bayes()}
    full, compact = (model_ops.fit_classifiers(train, settings, compact=c).models
                     for c in (False, True))
    assert compact["logistic"].stages[-1].numFeatures == 5  # good, day, spark, bad, a
    assert compact["bayes"].stages[-1].numFeatures == feat.NUM_FEATURES
    one, other = (model_ops.by_model(model_ops.predict_models(m, train, keep=("doc_id",)))
                  .orderBy("doc_id", "model").collect() for m in (full, compact))
    for a, b in zip(one, other, strict=True):
        assert (a.doc_id, a.model, a.predicted) == (b.doc_id, b.model, b.predicted)
        assert a.probability == pytest.approx(b.probability, abs=1e-9)
