"""CSV interchange: exports that read back exactly and imports of old stage files.

Quoting follows RFC 4180: a field holding a comma, quote or line break is
quoted and inner quotes are doubled, on both the writing and the reading
side.  White space at either end of a value is kept.  Null and empty strings
are both written as an empty field, so both read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import parse_token_list
from postlens.sources.workspace import materialize

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Old stage files put the pandas row index first, under an empty header cell.
LABELLED_STAGE_SCHEMA = T.StructType([
    T.StructField("_index", T.LongType()),
    T.StructField("tweetP", T.StringType()),
    T.StructField("Category", T.StringType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read UTF-8 CSV with a header; types are inferred only without a schema."""
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write CSV with a header; earlier output at ``path`` is replaced only if ``replace``.

    ``single_file`` gathers the rows into one part file; use it only for
    bounded results such as a capped export.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if replace else "errorifexists").options(**WRITE_OPTIONS).csv(path)


def export_posts(posts: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``username, tweet`` as one CSV file and return the file read back."""
    write_csv(posts.select("username", "tweet"), path, single_file=True, replace=replace)
    return read_csv(posts.sparkSession, path, "username string, tweet string")


def read_labelled_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read an old labelled stage CSV (``,tweetP,Category``) as ``clean_text, category``.

    The schema is declared, not inferred; the unnamed index column is dropped.
    """
    return read_csv(spark, path, LABELLED_STAGE_SCHEMA).select(
        F.col("tweetP").alias("clean_text"), F.col("Category").alias("category"))


def read_checked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled export (``doc_id,clean_text,category``) whose records may be broken.

    Adds ``reason`` and ``record``, both null for a good record.  A broken one has its text
    in ``record`` and nulls in the three fields; its reason is 'too_few_fields',
    'too_many_fields' or 'bad_id'.  A file is read by one task, as records may span lines;
    write large exports as many files.
    """
    rows = spark.read.options(**{**READ_OPTIONS, "mode": "PERMISSIVE",
                                 "columnNameOfCorruptRecord": "record"}) \
        .schema("doc_id bigint, clean_text string, category string, record string").csv(path)
    # What stands outside quotes has a comma per further field.
    commas = F.length(F.regexp_replace(F.regexp_replace("record", '"[^"]*"', ""), "[^,]", ""))
    reason = F.when(commas < 2, "too_few_fields").when(commas > 2, "too_many_fields") \
        .when(F.col("doc_id").isNull(), "bad_id")
    # An empty id breaks no parsing rule, so its record is written anew.
    rebuilt = F.to_csv(F.struct("doc_id", "clean_text", "category"), WRITE_OPTIONS)
    checked = rows.withColumn("reason", reason) \
        .withColumn("record", F.when(F.col("reason").isNotNull(), F.coalesce("record", rebuilt)))
    return checked.select(*[F.when(F.col("reason").isNull(), F.col(c)).alias(c)
                            for c in ("doc_id", "clean_text", "category")], "reason", "record")


def import_checked_csv(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Load the good records of a labelled export and set the broken ones aside.

    They go to the new tables ``records`` and ``rejected`` under ``out_path``.  Returns all
    rows of :func:`read_checked_csv`.
    """
    rows = materialize(read_checked_csv(spark, path), "checked-csv")
    rows.filter("reason IS NULL").drop("reason", "record").write.parquet(f"{out_path}/records")
    rows.filter("reason IS NOT NULL").select("reason", "record").write.parquet(f"{out_path}/rejected")
    return rows


def read_token_lists(df: DataFrame, column: str = "words", out: str = "tokens") -> DataFrame:
    """Replace a printed token list column (``['a', 'b']``) with an array column."""
    return df.withColumn(out, parse_token_list(F.col(column)))
