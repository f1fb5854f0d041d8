"""Refit the classifiers on recent posts and keep whichever version scores better.

The corpus the models were trained on ages.  Posts labelled by the lexicon are
fresh but weakly labelled, so both versions are compared on posts that neither
has seen before one of them is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.polarity import CATEGORIES
from postlens.operators import metrics, models as model_ops
from postlens.plans import training
from postlens.plans.corpus import labelled
from postlens.sources import tables
from postlens.sources.workspace import materialize, run_dir

CUTOFF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
VERSIONS = ("current", "fresh")


def retrain_on_fresh_posts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                           trained: training.Trained | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Compare the saved models with ones fitted on the posts written before ``cutoff``.

    Returns ``model, version, n_train, n_test, accuracy, weighted_f1, chosen``.  Both
    versions are tested against the lexicon on later posts whose text neither an earlier
    post nor the training corpus holds.  Without such posts, or without earlier posts to
    fit on, the current version stays.  The fresh models are saved in a new folder under
    ``out_dir``, next to the table ``versions``, from which :func:`load_chosen` takes the
    better one; ``trained`` names the current ones, which are never overwritten.
    """
    trained = trained or training.train_models(spark, data_dir)
    out = out_dir or run_dir(spark, "retrained")
    posts = materialize(labelled(spark, data_dir, carry=("created_at",))
                        .select("post_id", "clean_text", "category", "created_at"), "labelled")
    before = posts.filter(F.col("created_at") < F.lit(cutoff))
    seen = before.select("clean_text").union(
        tables.read_training_posts(spark, data_dir).select("clean_text")).distinct()
    test = materialize(posts.filter(F.col("created_at") >= F.lit(cutoff))
                       .join(seen, "clean_text", "left_anti"), "unseen-posts")
    n_fresh, n_test = before.count(), test.count()

    models, folders = {"current": trained.models}, {"current": trained.model_dir}
    if n_fresh:
        models["fresh"] = model_ops.fit_models(before).models
        folders["fresh"] = f"{out}/models"
        for name, model in models["fresh"].items():
            model_ops.save_model(model, f"{folders['fresh']}/{name}")

    scores = _scores(test, models, sorted({*CATEGORIES, *trained.labels}))
    versions = spark.createDataFrame(
        [(model, version, n, n_test, f"{folders[version]}/{model}" if version in folders else None)
         for model in model_ops.MODEL_NAMES
         for version, n in zip(VERSIONS, (trained.n_train, n_fresh))],
        "model string, version string, n_train bigint, n_test bigint, path string")
    best = Window.partitionBy("model").orderBy(F.col("weighted_f1").desc_nulls_last(), "version")
    (versions.join(scores, ["model", "version"], "left")
     .withColumn("chosen", F.row_number().over(best) == 1)   # 'current' sorts before 'fresh'
     .write.parquet(f"{out}/versions"))
    return spark.read.parquet(f"{out}/versions").drop("path").select(
        "model", "version", "n_train", "n_test", "accuracy", "weighted_f1", "chosen")


def _scores(test: DataFrame, models: dict[str, dict[str, PipelineModel]],
            classes: list[str]) -> DataFrame:
    """``model, version, accuracy, weighted_f1`` of every model on the ``test`` posts."""
    found = None
    for version, fitted in models.items():
        rows = model_ops.by_model(model_ops.predict_models(fitted, test, keep=("category",))) \
            .select("model", F.lit(version).alias("version"), "category", "predicted")
        found = rows if found is None else found.unionByName(rows)
    cells = metrics.confusion(found, "category", "predicted", keys=("model", "version"),
                              actual_classes=classes, predicted_classes=classes,
                              key_values=[(m, v) for v in models for m in models[v]])
    return metrics.f1_summary(materialize(cells, "version-cells"), keys=("model", "version")).drop("n")


def load_chosen(spark: SparkSession, out_dir: str, model: str) -> PipelineModel:
    """The version of ``model`` that :func:`retrain_on_fresh_posts` chose, for scoring jobs."""
    row = spark.read.parquet(f"{out_dir}/versions").filter((F.col("model") == model) & F.col("chosen"))
    return model_ops.load_model(row.first().path)
