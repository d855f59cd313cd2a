"""Structured Streaming over the news feeds.

Each feed is a file stream with the declared feed schema (the stored schema is checked first, so
a mismatch fails instead of binding by position). Articles are deduplicated on ``article_id`` in
the state store without a watermark, because a redelivery may arrive any time later; the state
holds one key per article, so on a cluster use the RocksDB state store provider. Sinks are
Parquet file sinks or idempotent per-batch writes, and every query keeps a checkpoint, so a
restart resumes at the first unprocessed file without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.models.text_models import class1_probability
from textlake.operators.chunks import chunk_words, clean_chunks
from textlake.operators.corpus import CORPUS_COLUMNS, FAKE, REAL, split_source_prefix, with_label
from textlake.session import path_exists
from textlake.sources.feeds import FEED_SCHEMA, check_schema, table_path

FEEDS = (("real_news", REAL), ("fake_news", FAKE))
#: Bytes of each feed that a micro-batch reads. Every batch visits all state partitions and reports to the
#: driver, so the number of batches has to follow the size of a feed, not its number of files.
BATCH_BYTES = 1 << 30


def read_feed_stream(spark: SparkSession, data_dir: str, name: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """One feed of ``data_dir`` as a stream of its Parquet files named ``<name>*.parquet``, in
    micro-batches of ``files_per_trigger`` files, or of about ``BATCH_BYTES``."""
    sample = table_path(data_dir, name)
    if path_exists(spark, sample):
        check_schema(spark.read.parquet(sample).schema, FEED_SCHEMA, sample)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(os.path.join(data_dir, f"{name}*.parquet"))


def article_stream(spark: SparkSession, data_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds labelled and unioned, each ``article_id`` once however late it repeats."""
    feeds = [with_label(read_feed_stream(spark, data_dir, name, files_per_trigger), label)
             for name, label in FEEDS]
    rows = feeds[0].unionByName(feeds[1])
    return rows.dropDuplicates(["article_id"])


def corpus_stream(spark: SparkSession, data_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Corpus rows as ``ingest_articles`` defines them, from the article stream."""
    rows = article_stream(spark, data_dir, files_per_trigger).withColumnRenamed(
        "article_id", "doc_id")
    return split_source_prefix(rows, only_label=REAL).select(*CORPUS_COLUMNS)


def chunk_stream(spark: SparkSession, data_dir: str, n: int = 500,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned ``n``-word chunks of each arriving article: ``doc_id, chunk_id, label, text``."""
    docs = corpus_stream(spark, data_dir, files_per_trigger).select("doc_id", "label", "text")
    return clean_chunks(chunk_words(docs, n)).select("doc_id", "chunk_id", "label", "text")


def run_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append the stream to a Parquet table until the available input is processed."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def day_of(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def daily_counts_stream(spark: SparkSession, data_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Running articles per class and UTC day of first arrival (an update-mode aggregate)."""
    rows = article_stream(spark, data_dir, files_per_trigger)
    return (rows.select("label", day_of(F.col("ingested_at")).alias("day"))
            .groupBy("label", "day").agg(F.count(F.lit(1)).alias("n_articles")))


def run_updates(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Write each micro-batch's updated aggregate rows to ``folder/batch_id=<id>``.

    A retried batch overwrites its own folder, so the log of updates is exactly once; the current
    value of a key is its row in the highest batch (see :func:`current_counts`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, folder: str, keys: list[str], value: str) -> DataFrame:
    """Per key, the value written by the latest batch of an update log."""
    log = spark.read.parquet(folder)
    return log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def score_stream(stream: DataFrame, model: PipelineModel, name: str = "score") -> DataFrame:
    """Attach a saved classifier's class-1 probability to each streamed row."""
    return class1_probability(model, stream, name)
