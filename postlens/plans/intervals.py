"""How far held-out scores could differ by chance, from redraws of the held-out texts.

A redraw takes each distinct text a Poisson number of times, once on average, with all
its documents.  Texts whose documents were labelled and predicted alike are
interchangeable, and Poisson numbers add up: one draw with the texts' number as its mean
stands for all of them.  So one pass over the documents leaves a small table, and the
redraws cost the same for any number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import models as model_ops
from postlens.plans import training

REDRAWS = 4000
SUBJECTS = (model_ops.LOGISTIC, model_ops.NAIVE_BAYES)
METRICS = ("accuracy", "weighted_f1")
SCHEMA = "metric string, subject string, value double, low double, high double"


def alike_texts(predictions: DataFrame) -> DataFrame:
    """``documents, texts``: how many texts have the same counts of (label, predictions).

    ``predictions`` has ``clean_text, category`` and one column per name of ``SUBJECTS``.
    """
    labels = ["category", *SUBJECTS]
    counted = predictions.groupBy("clean_text", *labels).agg(F.count("*").alias("n"))
    per_text = counted.groupBy("clean_text").agg(
        F.array_sort(F.collect_list(F.struct(*labels, "n"))).alias("documents"))
    return per_text.groupBy("documents").agg(F.count("*").alias("texts"))


def scores(cells: np.ndarray) -> np.ndarray:
    """Accuracy and weighted F1 (last axis) of confusion counts ``[..., actual, predicted]``."""
    right = np.diagonal(cells, axis1=-2, axis2=-1)
    support, guessed = cells.sum(-1), cells.sum(-2)
    total = support.sum(-1)
    with np.errstate(invalid="ignore", divide="ignore"):
        f1 = np.where(support + guessed > 0, 2 * right / (support + guessed), 0.0)
        return np.stack([right.sum(-1) / total, (support * f1).sum(-1) / total], axis=-1)


def score_intervals(predictions: DataFrame, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """95% interval of each model's scores and of their difference, first less second.

    Returns ``metric, subject, value, low, high``; the last three are null without rows.
    """
    spark = predictions.sparkSession
    groups = sorted((tuple(map(tuple, r.documents)), r.texts)
                    for r in alike_texts(predictions).collect())
    names = [(m, s) for m in METRICS for s in (*SUBJECTS, "difference")]
    if not groups:
        return spark.createDataFrame([(*n, None, None, None) for n in names], SCHEMA)
    classes = sorted({c for documents, _ in groups for d in documents for c in d[:-1]})
    cells = np.zeros((len(groups), len(SUBJECTS), len(classes), len(classes)))
    for k, (documents, _) in enumerate(groups):
        for actual, *predicted, n in documents:
            for model, guess in enumerate(predicted):
                cells[k, model, classes.index(actual), classes.index(guess)] += n
    texts = np.array([n for _, n in groups])
    drawn = np.random.default_rng(seed).poisson(texts, (REDRAWS, len(texts)))
    found = scores(np.tensordot(np.vstack([texts, drawn]), cells, 1))
    found = np.concatenate([found, found[:, :1] - found[:, 1:]], axis=1)  # draw, subject, metric
    low, high = np.nanpercentile(found[1:], [2.5, 97.5], axis=0)
    return spark.createDataFrame(
        [(m, s, *(float(x[k % 3, k // 3]) for x in (found[0], low, high)))
         for k, (m, s) in enumerate(names)], SCHEMA)


def heldout_score_intervals(spark: SparkSession, data_dir: str, seed: int = training.DEFAULT_SEED,
                            trained: training.Trained | None = None) -> DataFrame:
    """Both classifiers' held-out scores, and their difference, each with a 95% interval."""
    trained = trained or training.train_models(spark, data_dir, seed)
    found = model_ops.predict_models({m: trained.models[m] for m in SUBJECTS}, trained.test,
                                     keep=("clean_text", "category"))
    return score_intervals(found.select("clean_text", "category", *[
        F.col("predictions")[k]["predicted"].alias(m) for k, m in enumerate(SUBJECTS)]), seed)
