"""Jobs over the cleaned 500-word chunks of the 80/20 article split.

Each job takes the Spark session and the folder holding the feed tables, and returns a
DataFrame. Jobs that publish a table write it under the shared work folder first and return
what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.functions.text import clean_text, tokenize_whitespace, tokenize_words
from textlake.plans.pipeline import (
    CHUNKS_SQL,
    CLEAN_OUTSIDE_RE2,
    CORPUS_SQL,
    WHITESPACE_TOKEN_RE2,
    WORD_TOKEN_RE2,
    chunk_table,
    read_chunk_table,
    split_corpus,
    write_chunk_table,
)
from textlake.session import work_path


def _ws_tokens(text: str = "text"):
    return F.greatest(F.size(tokenize_whitespace(F.col(text))), F.lit(0))


def clean_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned 500-word chunks of every article, partitioned by split, and return the
    table as written: ``doc_id, chunk_id, split, label, text``."""
    return read_chunk_table(spark, write_chunk_table(spark, data_dir))


def holdout_chunk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much clean training and holdout text each class has.

    Writes the cleaned train and holdout chunk tables (one folder per split), then returns per
    split and label: articles with a chunk, chunks, white-space tokens and the longest chunk.
    """
    path = work_path(spark, "holdout_chunks")
    chunks = chunk_table(spark, data_dir).withColumn("n_tokens", _ws_tokens())
    chunks.write.mode("error").partitionBy("split").parquet(path)
    written = spark.read.parquet(path)
    return (written.groupBy("split", "label")
            .agg(F.count_distinct("doc_id").alias("n_docs"),
                 F.count(F.lit(1)).alias("n_chunks"),
                 F.sum("n_tokens").cast("long").alias("n_tokens"),
                 F.max("n_tokens").cast("int").alias("max_tokens")))


def article_length_by_label_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split of the 80/20 article split and class: articles, white-space tokens of the
    whole cleaned articles, their mean and the longest article, to check that the split keeps
    the length profiles of the classes alike. Null or blank text counts as 0 tokens.

    One hash aggregate with map-side combining over the article rows; only the text column is
    read besides the keys."""
    docs = split_corpus(spark, data_dir).select("split", "label", "text")
    n = F.greatest(F.size(tokenize_whitespace(clean_text(F.col("text")))), F.lit(0))
    return docs.select("split", "label", n.alias("_n")).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("_n").cast("long").alias("n_tokens"),
        F.avg("_n").alias("mean_tokens"), F.max("_n").cast("int").alias("max_tokens"))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct white-space tokens in the cleaned training chunks."""
    tokens = (chunk_table(spark, data_dir).where(F.col("split") == "train")
              .select(F.explode(tokenize_whitespace(F.col("text"))).alias("token")))
    return tokens.agg(F.count_distinct("token").cast("long").alias("n_words"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct white-space tokens of the training chunks (HyperLogLog++, 1% error),
    in memory that does not grow with the vocabulary."""
    tokens = (chunk_table(spark, data_dir).where(F.col("split") == "train")
              .select(F.explode(tokenize_whitespace(F.col("text"))).alias("token")))
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("long").alias("n_words_approx"))


def max_token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of the longest cleaned chunk over both splits (0 when there are none)."""
    chunks = chunk_table(spark, data_dir)
    return chunks.agg(F.coalesce(F.max(_ws_tokens()), F.lit(0)).cast("int").alias("max_tokens"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training majority class, per split.

    The majority label is the one with more training chunks, ties to 1. The chunk counts are
    aggregated first; the window then runs over that table of one row per split and label.
    """
    counts = chunk_table(spark, data_dir).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"))
    is_train = F.col("split") == "train"
    everything = Window.partitionBy()
    majority = F.coalesce(
        F.max_by(F.when(is_train, F.col("label")),
                 F.when(is_train, F.struct(F.col("n"), F.col("label")))).over(everything),
        F.lit(1))
    tagged = counts.withColumn("majority_label", majority.cast("int"))
    return (tagged.groupBy("split", "majority_label")
            .agg(F.sum("n").cast("long").alias("n_chunks"),
                 F.sum(F.when(F.col("label") == F.col("majority_label"), F.col("n"))
                       .otherwise(F.lit(0))).alias("_hits"))
            .select("split", "n_chunks", "majority_label",
                    (F.col("_hits") / F.col("n_chunks")).alias("accuracy")))


def truncated_chunks(spark: SparkSession, data_dir: str, max_len: int = 500) -> DataFrame:
    """Per split and label: chunks, and chunks with more than ``max_len`` word tokens after
    cleaning, whose start padding would cut."""
    chunks = chunk_table(spark, data_dir).withColumn(
        "_n", F.greatest(F.size(tokenize_words(F.col("text"))), F.lit(0)))
    return chunks.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.sum(F.when(F.col("_n") > max_len, 1).otherwise(0)).cast("long").alias("n_truncated"))


def cross_split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout chunks whose cleaned text also occurs among training chunks, with how many
    training chunks carry it. Texts are matched through a hash join on the exact text."""
    chunks = chunk_table(spark, data_dir)
    train = (chunks.where(F.col("split") == "train").groupBy("text")
             .agg(F.count(F.lit(1)).alias("n_train_copies")))
    hold = chunks.where(F.col("split") == "holdout").select("doc_id", "chunk_id", "label", "text")
    return hold.join(train, "text").select("doc_id", "chunk_id", "label", "n_train_copies")


_WS = WHITESPACE_TOKEN_RE2
_WORD = WORD_TOKEN_RE2

CLEAN_CHUNKS_SQL = "WITH " + CHUNKS_SQL + """
SELECT doc_id, chunk_id, split, label, text FROM chunks"""

HOLDOUT_CHUNK_SUMMARY_SQL = "WITH " + CHUNKS_SQL + f"""
SELECT split, label, count(DISTINCT doc_id) AS n_docs, count(*) AS n_chunks,
       CAST(sum(len(regexp_extract_all(text, '{_WS}'))) AS BIGINT) AS n_tokens,
       CAST(max(len(regexp_extract_all(text, '{_WS}'))) AS INTEGER) AS max_tokens
FROM chunks GROUP BY split, label"""

VOCABULARY_SIZE_SQL = "WITH " + CHUNKS_SQL + f"""
SELECT count(DISTINCT token) AS n_words
FROM (SELECT unnest(regexp_extract_all(text, '{_WS}')) AS token FROM chunks
      WHERE split = 'train')"""

MAX_TOKEN_LENGTH_SQL = "WITH " + CHUNKS_SQL + f"""
SELECT CAST(coalesce(max(len(regexp_extract_all(text, '{_WS}'))), 0) AS INTEGER) AS max_tokens
FROM chunks"""

MAJORITY_BASELINE_SQL = "WITH " + CHUNKS_SQL + """,
counts AS (SELECT split, label, count(*) AS n FROM chunks GROUP BY split, label),
majority AS (SELECT coalesce(first(label ORDER BY n DESC, label DESC) FILTER (WHERE split = 'train'), 1)
             AS majority_label FROM counts)
SELECT split, CAST(sum(n) AS BIGINT) AS n_chunks, CAST(any_value(m.majority_label) AS INTEGER)
       AS majority_label,
       sum(CASE WHEN label = m.majority_label THEN n ELSE 0 END) / sum(n) AS accuracy
FROM counts, majority m GROUP BY split"""

TRUNCATED_CHUNKS_SQL = "WITH " + CHUNKS_SQL + f"""
SELECT split, label, count(*) AS n_chunks,
       CAST(sum(CASE WHEN len(regexp_extract_all(text, '{_WORD}')) > 500 THEN 1 ELSE 0 END)
            AS BIGINT) AS n_truncated
FROM chunks GROUP BY split, label"""

CROSS_SPLIT_DUPLICATES_SQL = "WITH " + CHUNKS_SQL + """,
train AS (SELECT text, count(*) AS n_train_copies FROM chunks WHERE split = 'train' GROUP BY text)
SELECT h.doc_id, h.chunk_id, h.label, t.n_train_copies
FROM chunks h JOIN train t ON h.text = t.text WHERE h.split = 'holdout'"""

ARTICLE_LENGTH_BY_LABEL_AND_SPLIT_SQL = "WITH " + CORPUS_SQL + f""",
lengths AS (
  SELECT split, label,
         coalesce(len(regexp_extract_all(
           regexp_replace(lower(text), '{CLEAN_OUTSIDE_RE2}', ' ', 'g'), '{_WS}')), 0) AS n
  FROM split_corpus
)
SELECT split, label, count(*) AS n_articles, CAST(sum(n) AS BIGINT) AS n_tokens,
       avg(n) AS mean_tokens, CAST(max(n) AS INTEGER) AS max_tokens
FROM lengths GROUP BY split, label"""
