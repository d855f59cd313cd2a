"""Readers for the news feeds and the modelling tables, with declared schemas.

Parquet binds columns by name and silently fills a missing column with nulls, so every reader
first compares the stored schema with the declared one and fails on a mismatch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
])

# CSV exports of the feeds carry only the four text columns.
ARTICLE_CSV_SCHEMA = T.StructType([
    T.StructField("title", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
])

# Exports that keep the feed's row id.
FEED_CSV_SCHEMA = T.StructType([T.StructField("article_id", T.LongType(), False), *ARTICLE_CSV_SCHEMA])

CHUNK_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("article_id", T.LongType(), False),
    T.StructField("chunk_id", T.IntegerType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("label", T.IntegerType(), False),
    T.StructField("score", T.DoubleType(), True),
])

EPOCH_LOG_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("loss", T.DoubleType(), True),
    T.StructField("accuracy", T.DoubleType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

SWEEP_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("units", T.IntegerType(), False),
    T.StructField("epochs", T.IntegerType(), False),
    T.StructField("batch_size", T.IntegerType(), False),
    T.StructField("chunk_words", T.IntegerType(), True),
    T.StructField("num_words", T.IntegerType(), False),
    T.StructField("max_len", T.IntegerType(), True),
    T.StructField("patience", T.IntegerType(), False),
    T.StructField("min_delta", T.DoubleType(), False),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("list_name", T.StringType(), False),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("vector", T.ArrayType(T.FloatType(), True), True),
])

TABLE_SCHEMAS = {
    "real_news": FEED_SCHEMA,
    "fake_news": FEED_SCHEMA,
    "chunk_scores": CHUNK_SCORES_SCHEMA,
    "epoch_log": EPOCH_LOG_SCHEMA,
    "sweep_runs": SWEEP_RUNS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored columns differ from the declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return type(stored) is type(declared)


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless the stored fields have the declared names and types."""
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if not _same_type(have[n], want[n]))
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{what}: missing {missing}, unexpected {extra}, wrong type {wrong}")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema after checking the stored one against it."""
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables of a data folder, read with its declared schema."""
    return read_parquet_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The wire feed (``real_news``) and the fabricated feed (``fake_news``)."""
    return read_table(spark, data_dir, "real_news"), read_table(spark, data_dir, "fake_news")


def read_articles_csv(spark: SparkSession, path: str, schema: T.StructType = ARTICLE_CSV_SCHEMA,
                      na_values: tuple[str, ...] = ()) -> DataFrame:
    """Read an article CSV with a header and quoted, multi-line fields.

    ``""`` is an escaped quote, a lone space is kept and an empty field is null. A header that does
    not match the schema fails instead of binding by position. ``na_values`` lists extra strings
    to read as null (none by default). Multi-line CSV files do not split, so convert them to
    Parquet once before heavy work.
    """
    from pyspark.sql import functions as F

    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", False).option("mode", "FAILFAST")
          .csv(path))
    if na_values:
        nulls = list(na_values)
        df = df.select(*[F.when(F.col(f.name).isin(nulls), F.lit(None)).otherwise(F.col(f.name))
                         .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema.fields])
    return df


def write_articles_csv(df: DataFrame, path: str) -> None:
    """Write articles as CSV with a header, quoting with ``"`` and keeping outer white space."""
    (df.write.mode("error").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
