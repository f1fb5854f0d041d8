"""Training corpus preparation and TF-IDF features.

Hashing uses MLlib's ``HashingTF`` (MurmurHash3 x86_32, seed 42, over UTF-8
bytes), the bucket function the classifiers are trained with; SQL ``hash()``
uses another variant and would give other buckets.  Sparse vectors are turned
into ``(bucket, value)`` rows by parsing their string form in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    HashingTF, IDF, RegexTokenizer, StringIndexer, VarianceThresholdSelector,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 262_144
MIN_DOC_FREQ = 3
TEST_FRACTION = 0.1


def usable_documents(training: DataFrame) -> DataFrame:
    """Distinct ``doc_id`` with clean text neither null nor empty and a category.

    Rows sharing a ``doc_id`` are copies, so filtering before the dedupe is
    equivalent and lets the filter reach the Parquet scan.
    """
    return (training
            .filter(F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
                    & F.col("category").isNotNull())
            .dropDuplicates(["doc_id"]))


def index_labels(usable: DataFrame) -> DataFrame:
    """``category, n, label``: 0.0 for the most frequent category, ties by name."""
    counts = usable.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def split_side(clean_text: Column, seed: int, test_fraction: float = TEST_FRACTION) -> Column:
    """'train' or 'test' from a hash of the text and the seed alone.

    Equal texts always land on the same side, whatever the partitioning or
    row order; another seed gives another split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), clean_text), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(test_fraction * 1_000_000))), F.lit("test")) \
        .otherwise(F.lit("train"))


def tokenizer(input_col: str = "clean_text", output_col: str = "words") -> RegexTokenizer:
    """Lower-cased runs of non-white-space characters (no empty tokens)."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=r"\s+",
                          gaps=True, toLowercase=True, minTokenLength=1)


def hashing_tf(input_col: str = "words", output_col: str = "raw_features") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=NUM_FEATURES)


def idf(input_col: str = "raw_features", output_col: str = "features") -> IDF:
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=MIN_DOC_FREQ)


def varying(input_col: str = "features", output_col: str = "varying_features",
            ) -> VarianceThresholdSelector:
    """The features that differ between documents; a bucket without a known term never does."""
    return VarianceThresholdSelector(featuresCol=input_col, outputCol=output_col,
                                     varianceThreshold=0.0)


def label_indexer(input_col: str = "category", output_col: str = "label") -> StringIndexer:
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error")


_SPARSE = r"^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$"


def sparse_entries(vector: Column) -> Column:
    """``array<struct(bucket int, value double)>`` of a sparse vector's entries."""
    text = vector.cast("string")
    idx = F.regexp_extract(text, _SPARSE, 2)
    vals = F.regexp_extract(text, _SPARSE, 3)
    empty = F.array().cast("array<string>")
    idx_arr = F.when(idx == "", empty).otherwise(F.split(idx, ",")).cast("array<int>")
    val_arr = F.when(vals == "", empty).otherwise(F.split(vals, ",")).cast("array<double>")
    return F.arrays_zip(idx_arr.alias("bucket"), val_arr.alias("value"))


def hashed_counts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, bucket, tf`` for every bucket holding at least one token."""
    words = tokenizer().transform(docs.select(key, "clean_text"))
    hashed = hashing_tf().transform(words)
    return (hashed.select(key, F.explode(sparse_entries(F.col("raw_features"))).alias("_e"))
            .select(key, F.col("_e.bucket").alias("bucket"),
                    F.col("_e.value").cast("bigint").alias("tf")))
