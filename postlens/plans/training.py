"""Training, evaluating and applying the TF-IDF sentiment classifiers.

The training corpus is split by a hash of the text, so the split is
repeatable and every copy of a text lands on one side.  Models are fitted on
the training side only, saved as complete pipelines and then used to score
labelled posts.  Every job fits anew on the corpus as it is; pass ``trained``
(the result of :func:`train_models`) to share one fit between jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.polarity import CATEGORIES
from postlens.functions.text import tokenize
from postlens.operators import features as feat
from postlens.operators import lexicon as lex_ops
from postlens.operators import metrics
from postlens.operators import models as model_ops
from postlens.operators.near_copies import near_copy_groups
from postlens.plans.corpus import labelled, write_labelled
from postlens.sources import tables
from postlens.sources.workspace import materialize, run_dir

DEFAULT_SEED = 42


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.usable_documents(tables.read_training_posts(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label id of each category, most frequent first."""
    return feat.index_labels(usable(spark, data_dir)).select("category", "n", "label")


def category_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The corpus's categories by label; a classifier keeps the same list."""
    return [r.category for r in index_labels(spark, data_dir).orderBy("label").collect()]


def split_train_test(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """'train' or 'test' for each usable document, decided by its text and the seed."""
    return usable(spark, data_dir).select(
        "doc_id", feat.split_side(F.col("clean_text"), seed).alias("side"))


def _split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return usable(spark, data_dir).withColumn("side", feat.split_side(F.col("clean_text"), seed))


def train_side(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The usable documents on the training side of the split."""
    return _split(spark, data_dir, seed).filter(F.col("side") == "train").drop("side")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per usable document and hash bucket (262,144 buckets)."""
    return feat.hashed_counts(usable(spark, data_dir))


def _idf(counts: DataFrame, m: int) -> DataFrame:
    m_lit = F.lit(int(m))
    per_bucket = counts.groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    value = F.when(F.col("df") >= feat.MIN_DOC_FREQ,
                   F.log((m_lit + 1).cast("double") / (F.col("df") + 1).cast("double"))) \
        .otherwise(F.lit(0.0))
    return per_bucket.select(F.col("bucket").cast("int").alias("bucket"), "df", value.alias("idf"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF per hash bucket over all usable documents."""
    docs = usable(spark, data_dir)
    return _idf(feat.hashed_counts(docs), docs.count())


def _tfidf(docs: DataFrame) -> DataFrame:
    counts = feat.hashed_counts(docs)
    idf = _idf(counts, docs.count())
    # At most NUM_FEATURES rows, so the IDF table has a fixed size bound.
    return (counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select("doc_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight per usable document and bucket, unnormalized."""
    return _tfidf(usable(spark, data_dir))


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and per-bucket log weights of multinomial naive Bayes (smoothing 1)."""
    docs = usable(spark, data_dir)
    labels = feat.index_labels(docs)
    m = docs.count()
    k = labels.count()
    v = feat.NUM_FEATURES
    weights = _tfidf(docs).join(docs.select("doc_id", "category"), "doc_id")
    s_cj = weights.groupBy("category", "bucket").agg(F.sum("weight").alias("s_cj"))
    s_c = weights.groupBy("category").agg(F.sum("weight").alias("s_c"))
    buckets = weights.select("bucket").distinct()
    grid = buckets.withColumn("category", F.explode(
        F.array(*[F.lit(c) for c in category_list(spark, data_dir)])))
    prior = F.log((F.col("n") + 1).cast("double") / F.lit(float(m + k)))
    return (grid.join(s_cj, ["category", "bucket"], "left")
            .join(s_c, "category", "left")
            .join(labels, "category")
            .select("category", "label", F.col("bucket").cast("int").alias("bucket"),
                    prior.alias("log_prior"),
                    F.log((F.coalesce(F.col("s_cj"), F.lit(0.0)) + 1.0)
                          / (F.coalesce(F.col("s_c"), F.lit(0.0)) + float(v))).alias("log_weight")))


# ------------------------------------------------------------- model fitting

@dataclass
class Trained:
    models: dict
    labels: list
    n_train: int
    n_test: int
    test: DataFrame
    model_dir: str


def train_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 which: tuple[str, ...] = model_ops.MODEL_NAMES) -> Trained:
    """Fit both classifiers, or those named, on the training side of the split and save them."""
    return train_on_split(_split(spark, data_dir, seed), which)


def train_on_split(docs: DataFrame, which: tuple[str, ...] = model_ops.MODEL_NAMES) -> Trained:
    """Fit and save classifiers on the ``docs`` whose ``side`` is 'train'; the rest is held out."""
    spark = docs.sparkSession
    out = run_dir(spark, "models")
    docs.write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    fitted = model_ops.fit_models(train, which)
    for name, model in fitted.models.items():
        model_ops.save_model(model, f"{out}/{name}")
    return Trained(fitted.models, fitted.labels, train.count(), test.count(), test, out)


def train_all_documents(spark: SparkSession, data_dir: str) -> Trained:
    """Naive Bayes and its features fitted on every usable document."""
    docs = usable(spark, data_dir)
    out = run_dir(spark, "models-all")
    fitted = model_ops.fit_models(docs, which=(model_ops.NAIVE_BAYES,))
    model_ops.save_model(fitted.models[model_ops.NAIVE_BAYES], f"{out}/{model_ops.NAIVE_BAYES}")
    return Trained(fitted.models, fitted.labels, docs.count(), 0, docs.limit(0), out)


def heldout_predictions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                        trained: Trained | None = None) -> DataFrame:
    """Every held-out document with each classifier's probabilities and prediction."""
    trained = trained or train_models(spark, data_dir, seed)
    found = model_ops.predict_models(trained.models, trained.test,
                                     keep=("doc_id", "clean_text", "category"))
    return model_ops.by_model(found).select("model", "doc_id", "clean_text", "category",
                                            "predicted", "probability", "labels")


def _test_cells(spark: SparkSession, data_dir: str, trained: Trained) -> DataFrame:
    classes = category_list(spark, data_dir)
    return metrics.confusion(heldout_predictions(spark, data_dir, trained=trained),
                             "category", "predicted", keys=("model",),
                             actual_classes=classes, predicted_classes=classes,
                             key_values=[(m,) for m in trained.models])


def train_sentiment_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           trained: Trained | None = None) -> DataFrame:
    """Fit, save and score both classifiers on a 90/10 split of the corpus."""
    trained = trained or train_models(spark, data_dir, seed)
    cells = _test_cells(spark, data_dir, trained)
    path = f"{run_dir(spark, 'heldout')}/test_confusion"
    cells.write.parquet(path)
    cells = spark.read.parquet(path)
    summary = metrics.f1_summary(cells, keys=("model",))
    return summary.select(
        "model", F.lit(trained.n_train).cast("bigint").alias("n_train"),
        F.lit(trained.n_test).cast("bigint").alias("n_test"), "accuracy", "weighted_f1")


def heldout_confusion(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                      trained: Trained | None = None) -> DataFrame:
    """Test-side confusion counts of each classifier against the stored labels."""
    return _test_cells(spark, data_dir, trained or train_models(spark, data_dir, seed))


def train_logistic(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   trained: Trained | None = None) -> DataFrame:
    """Training objective of the logistic regression per iteration."""
    trained = trained or train_models(spark, data_dir, seed, (model_ops.LOGISTIC,))
    history = trained.models[model_ops.LOGISTIC].stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, loss double")


def split_near_copies(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the corpus so that no held-out text has a near copy in the training part.

    Returns ``doc_id, group_id, side``.  Both classifiers are fitted on the training side;
    their held-out scores are written next to them, as the table ``scores``.
    """
    docs = materialize(usable(spark, data_dir), "usable-documents")
    grouped = materialize(docs.join(near_copy_groups(docs), "doc_id"), "near-copies")
    # The group's least text stands for all of it, so a group's size has no say.
    sides = grouped.groupBy("group_id").agg(
        feat.split_side(F.min("clean_text"), seed).alias("side"))
    trained = train_on_split(grouped.join(sides, "group_id"))
    train_sentiment_models(spark, data_dir, seed, trained).write.parquet(f"{trained.model_dir}/scores")
    return spark.read.parquet(f"{trained.model_dir}/split").select("doc_id", "group_id", "side")


# ------------------------------------------------------- scoring new posts

def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus written once to the shared folder and read back."""
    return write_labelled(labelled(spark, data_dir),
                          f"{run_dir(spark, 'labelled')}/labelled_posts")


def _with_class_probabilities(pred: DataFrame, labels: list[str]) -> DataFrame:
    cols = []
    for c in CATEGORIES:
        idx = labels.index(c) + 1 if c in labels else None
        cols.append((F.element_at("probability", idx) if idx else F.lit(None).cast("double"))
                    .alias(f"p_{c}"))
    return pred.select("*", *cols)


def predict_logistic(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     trained: Trained | None = None) -> DataFrame:
    """Class probabilities and predicted class of the logistic model per labelled post."""
    trained = trained or train_models(spark, data_dir, seed, (model_ops.LOGISTIC,))
    model = trained.models[model_ops.LOGISTIC]
    pred = model_ops.predict(model, labelled_table(spark, data_dir))
    return _with_class_probabilities(pred, model_ops.model_labels(model)) \
        .select("post_id", "p_positive", "p_negative", "p_neutral", "predicted")


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes (fitted on the whole corpus) class and probability per labelled post."""
    trained = train_all_documents(spark, data_dir)
    pred = model_ops.predict(trained.models[model_ops.NAIVE_BAYES], labelled_table(spark, data_dir))
    return pred.select("post_id", "predicted", F.array_max("probability").alias("probability"))


def save_and_reload_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          trained: Trained | None = None) -> DataFrame:
    """Save both fitted classifiers (twice, overwriting), reload and compare predictions."""
    trained = trained or train_models(spark, data_dir, seed)
    rows = labelled_table(spark, data_dir)
    out = run_dir(spark, "saved-models")
    # Each reloaded model runs its own feature stages, on the rows the originals have scored.
    scored = model_ops.predict_models(trained.models, rows, keep=("post_id", "clean_text"))
    keep, same = ("post_id", "clean_text", "predictions"), []
    for k, (name, model) in enumerate(trained.models.items()):
        path = f"{out}/{name}"
        model_ops.save_model(model, path)
        # Saving again replaces the save this run has just made.
        model_ops.save_model(model, path, replace=True)
        before = F.col("predictions")[k]
        equal = (before["predicted"] == F.col("predicted")) & (before["probability"] == F.col("probability"))
        scored = model_ops.predict(model_ops.load_model(path), scored, keep=keep) \
            .withColumn(f"_equal_{k}", F.coalesce(equal, F.lit(False))) \
            .drop("predicted", "probability", "labels")
        keep = (*keep, f"_equal_{k}")
        same.append(F.struct(F.lit(name).alias("model"),
                             F.count_if(F.col(f"_equal_{k}")).alias("n_equal")))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*same).alias("same")) \
        .select("n_rows", F.inline("same")).select("model", "n_rows", "n_equal")


def export_predictions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       fmt: str = "parquet", trained: Trained | None = None) -> DataFrame:
    """Write each model's predictions (vectors as arrays) and read them back."""
    trained = trained or train_models(spark, data_dir, seed)
    rows = labelled_table(spark, data_dir)
    out = run_dir(spark, "predictions")
    parts = []
    for name, model in trained.models.items():
        pred = model_ops.predict(model, rows, keep=("post_id", "clean_text", "category")) \
            .select(F.lit(name).alias("model"), "post_id", "clean_text", "category",
                    "predicted", "probability", "labels")
        path = f"{out}/{name}"
        if fmt == "csv":
            (pred.withColumn("probability", F.to_json("probability"))
             .withColumn("labels", F.to_json("labels"))
             .write.option("header", True).option("escape", '"').csv(path))
            back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                    .schema("model string, post_id bigint, clean_text string, category string, "
                            "predicted string, probability string, labels string").csv(path)
                    .withColumn("probability", F.from_json("probability", "array<double>"))
                    .withColumn("labels", F.from_json("labels", "array<string>")))
        else:
            pred.write.parquet(path)
            back = spark.read.parquet(path)
        parts.append(back)
    return parts[0].unionByName(parts[1])


def model_agreement(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    trained: Trained | None = None) -> DataFrame:
    """Cross-tabulation of logistic and naive Bayes predictions on labelled posts."""
    trained = trained or train_models(spark, data_dir, seed)
    order = (model_ops.LOGISTIC, model_ops.NAIVE_BAYES)
    found = model_ops.predict_models({m: trained.models[m] for m in order},
                                     labelled_table(spark, data_dir))
    cells = metrics.confusion(
        found.select(F.col("predictions")[0]["predicted"].alias("lr_predicted"),
                     F.col("predictions")[1]["predicted"].alias("nb_predicted")),
        "lr_predicted", "nb_predicted")
    return cells.select(F.col("actual").alias("lr_predicted"),
                        F.col("predicted").alias("nb_predicted"), "n")


def audit_disagreements(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                        trained: Trained | None = None) -> DataFrame:
    """Labelled posts whose logistic prediction differs from the lexicon label."""
    trained = trained or train_models(spark, data_dir, seed, (model_ops.LOGISTIC,))
    model = trained.models[model_ops.LOGISTIC]
    pred = model_ops.predict(model, labelled_table(spark, data_dir),
                             keep=("post_id", "clean_text", "category"))
    return (pred.filter(F.col("predicted") != F.col("category"))
            .select("post_id", "clean_text", "category", "predicted",
                    F.array_max("probability").alias("confidence")))


def _audit_cells(spark: SparkSession, data_dir: str, trained: Trained) -> tuple[DataFrame, str]:
    out = run_dir(spark, "audit")
    models = {name: model_ops.load_model(f"{trained.model_dir}/{name}")
              for name in model_ops.MODEL_NAMES}
    found = model_ops.predict_models(models, labelled_table(spark, data_dir),
                                     keep=("post_id", "category"))
    model_ops.by_model(found).write.partitionBy("model").parquet(f"{out}/predictions")
    cells = metrics.confusion(spark.read.parquet(f"{out}/predictions"), "category", "predicted",
                              keys=("model",), key_values=[(m,) for m in model_ops.MODEL_NAMES])
    return cells, out


def score_and_audit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    trained: Trained | None = None) -> DataFrame:
    """Confusion counts of both saved models against the lexicon labels.

    Also writes each model's predictions and per-class false-positive rates.
    """
    cells, out = _audit_cells(spark, data_dir,
                            trained or train_models(spark, data_dir, seed))
    cells.write.parquet(f"{out}/confusion")
    cells = spark.read.parquet(f"{out}/confusion")
    metrics.false_positive_rates(cells, keys=("model",)) \
        .write.parquet(f"{out}/false_positive_rates")
    return cells


def model_false_positive_rates(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                               trained: Trained | None = None) -> DataFrame:
    """Per model and class: false positives, true negatives and their rate."""
    cells, _ = _audit_cells(spark, data_dir,
                            trained or train_models(spark, data_dir, seed))
    return metrics.false_positive_rates(cells, keys=("model",)) \
        .select("model", "category", "fp", "tn", "fpr")


# ----------------------------------------------- lexicon against stored labels

def _lexicon_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = (usable(spark, data_dir).withColumnRenamed("category", "stored")
            .withColumn("_tokens", tokenize(F.col("clean_text"))))
    scored = lex_ops.score_tokens(docs, "_tokens", "doc_id", tables.read_lexicon(spark, data_dir))
    return metrics.confusion(scored, "stored", "category",
                             actual_classes=category_list(spark, data_dir),
                             predicted_classes=CATEGORIES)


def lexicon_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label against lexicon category for each usable training document."""
    return _lexicon_cells(spark, data_dir)


def lexicon_label_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the lexicon against the stored labels."""
    return metrics.f1_summary(_lexicon_cells(spark, data_dir))


def lexicon_label_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class false-positive rate of the lexicon against the stored labels."""
    return metrics.false_positive_rates(_lexicon_cells(spark, data_dir)) \
        .select("category", "fp", "tn", "fpr")
