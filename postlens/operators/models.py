"""TF-IDF sentiment classifiers: fitting, persistence and prediction.

The feature stages (tokenizer, hashing, IDF, label index) are fitted once on
the training data and their output is persisted; both classifiers are then
fitted on the same features and wrapped with those stages into complete
``PipelineModel``s, so a saved model carries its features and label order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import features as feat

LOGISTIC = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
MODEL_NAMES = (LOGISTIC, NAIVE_BAYES)


def logistic_regression(penalty: float = 0.3) -> LogisticRegression:
    """Multinomial logistic regression: 20 iterations, L2 ``penalty``."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                              regParam=penalty, elasticNetParam=0.0, family="multinomial",
                              tol=1e-6, fitIntercept=True, standardization=True,
                              aggregationDepth=2)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes over TF-IDF weights with additive ``smoothing``."""
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                      modelType="multinomial")


def feature_pipeline() -> Pipeline:
    return Pipeline(stages=[feat.tokenizer(), feat.hashing_tf(), feat.idf(),
                            feat.label_indexer()])


@dataclass
class FittedModels:
    """Both fitted classifiers with their shared feature stages."""
    models: dict[str, PipelineModel]
    labels: list[str]


def fit_models(train: DataFrame, which: tuple[str, ...] = MODEL_NAMES) -> FittedModels:
    """Fit both classifiers, or those named, with their usual settings."""
    usual = {LOGISTIC: logistic_regression, NAIVE_BAYES: naive_bayes}
    return fit_classifiers(train, {name: usual[name]() for name in which})


def fit_classifiers(train: DataFrame, classifiers: dict[str, LogisticRegression | NaiveBayes],
                    compact: bool = False) -> FittedModels:
    """Fit the feature stages once, then each classifier on the same features.

    ``compact`` fits logistic regression on the features that vary.  Others get no weight
    anyway, so it predicts the same, but its weights are as many as the known buckets, not
    all 262,144.  Naive Bayes smooths over every bucket and always sees them all.
    """
    features_model = feature_pipeline().fit(train.select("clean_text", "category"))
    featurized = features_model.transform(train.select("clean_text", "category")) \
        .select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted, selector = {}, feat.varying().fit(featurized) if compact else None
        for name, estimator in classifiers.items():
            stages, rows = features_model.stages, featurized
            if selector and selector.selectedFeatures and isinstance(estimator, LogisticRegression):
                stages, rows = [*stages, selector], selector.transform(featurized)
                estimator = estimator.copy().setFeaturesCol(selector.getOutputCol())
            fitted[name] = PipelineModel(stages=[*stages, estimator.fit(rows)])
    finally:
        featurized.unpersist()
    labels = list(features_model.stages[-1].labelsArray[0])
    return FittedModels(fitted, labels)


def model_labels(model: PipelineModel) -> list[str]:
    """Category names in the model's label order."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
    raise ValueError("model has no label index stage")


def save_model(model: PipelineModel, path: str, replace: bool = False) -> None:
    """Save a fitted pipeline; an earlier save at ``path`` is replaced only if ``replace``."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """``keep..., predicted, probability (array<double>), labels``.

    Only ``clean_text`` is read from ``df``; no label column is needed.  The
    prediction is decoded with the model's own label order.
    """
    labels = model_labels(model)
    label_arr = F.array(*[F.lit(c) for c in labels])
    # Carried columns are renamed so no pipeline stage (such as the label
    # index, which reads ``category``) ever sees them.
    carried = [F.col(c).alias(f"_keep_{c}") for c in keep]
    out = model.transform(df.select(*carried, "clean_text"))
    return out.select(
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
        F.element_at(label_arr, F.col("prediction").cast("int") + 1).alias("predicted"),
        vector_to_array(F.col("probability")).alias("probability"),
        label_arr.alias("labels"))


def predict_models(models: dict[str, PipelineModel], df: DataFrame,
                   keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """``keep..., predictions``: one prediction of each model per row of ``df``.

    The models must have been fitted together (see :func:`fit_models`): their
    shared feature stages run once.  ``predictions`` holds a struct of
    ``model, predicted, probability, labels`` per model, in the order given.
    """
    carried = [F.col(c).alias(f"_keep_{c}") for c in keep]
    stages = {stage.uid: stage for model in models.values() for stage in model.stages[:-1]}
    rows = PipelineModel(stages=list(stages.values())).transform(df.select(*carried, "clean_text"))
    predictions = []
    for k, (name, model) in enumerate(models.items()):
        classifier = model.stages[-1].copy()
        classifier.setRawPredictionCol(f"_raw_{k}").setProbabilityCol(f"_probability_{k}") \
            .setPredictionCol(f"_prediction_{k}")
        rows = classifier.transform(rows)
        labels = F.array(*[F.lit(c) for c in model_labels(model)])
        predictions.append(F.struct(
            F.lit(name).alias("model"),
            F.element_at(labels, F.col(f"_prediction_{k}").cast("int") + 1).alias("predicted"),
            vector_to_array(F.col(f"_probability_{k}")).alias("probability"),
            labels.alias("labels")))
    return rows.select(*[F.col(f"_keep_{c}").alias(c) for c in keep],
                       F.array(*predictions).alias("predictions"))


def by_model(predictions: DataFrame) -> DataFrame:
    """One row per model of :func:`predict_models` output.

    There is always a prediction.  The outer form spares Spark the test for empty arrays,
    for which it would work out every prediction several times more.
    """
    keep = [c for c in predictions.columns if c != "predictions"]
    return predictions.select(*keep, F.inline_outer("predictions"))
