"""Streaming jobs: ingest the feeds into the corpus table, keep daily arrival counts, append
cleaned chunks and score arriving chunks with a saved model.

Each job runs its query until the available feed files are processed and then returns the table
it maintains, read back from storage. Tables and checkpoints live under the shared work folder;
running a job again with the same folders resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.models.text_models import fit_tfidf_classifier
from textlake.operators.corpus import CORPUS_COLUMNS
from textlake.operators.tfidf import fit_terms
from textlake.functions.text import tokenize_terms
from textlake.plans.pipeline import CHUNKS_SQL, CORPUS_SQL, materialized_chunks
from textlake.session import work_path
from textlake.streaming.feeds import (
    chunk_stream,
    corpus_stream,
    current_counts,
    daily_counts_stream,
    run_to_table,
    run_updates,
    score_stream,
)
from textlake.plans.model_jobs import load_tfidf_model


def _folders(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    root = folder or work_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def stream_ingest_articles(spark: SparkSession, data_dir: str, folder: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Stream both feeds into the corpus table, once per article; returns the table."""
    table, checkpoint = _folders(spark, "stream_corpus", folder)
    run_to_table(corpus_stream(spark, data_dir, files_per_trigger), table, checkpoint)
    return spark.read.parquet(table).select(*CORPUS_COLUMNS)


def stream_label_counts_daily(spark: SparkSession, data_dir: str, folder: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Running count of new articles per class and UTC arrival day; returns the current counts."""
    updates, checkpoint = _folders(spark, "stream_daily_counts", folder)
    run_updates(daily_counts_stream(spark, data_dir, files_per_trigger), updates, checkpoint)
    return current_counts(spark, updates, ["label", "day"], "n_articles").select(
        "label", "day", F.col("n_articles").cast("long"))


def stream_chunk_table(spark: SparkSession, data_dir: str, folder: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Append the cleaned 500-word chunks of each arriving article once; returns the table."""
    table, checkpoint = _folders(spark, "stream_chunks", folder)
    run_to_table(chunk_stream(spark, data_dir, files_per_trigger=files_per_trigger), table,
                 checkpoint)
    return spark.read.parquet(table).select("doc_id", "chunk_id", "label", "text")


def train_chunk_classifier(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Fit and save a TF-IDF classifier on the cleaned training chunks; returns its folder.

    The chunks are written first, since counting, choosing terms and fitting each read them."""
    train = materialized_chunks(spark, data_dir).where(F.col("split") == "train").select(
        "doc_id", "chunk_id", "label", "text")
    terms = fit_terms(train.select("doc_id", "chunk_id", tokenize_terms(F.col("text"))
                                   .alias("terms")).withColumn(
        "doc_id", F.concat_ws(":", "doc_id", "chunk_id")))
    terms_path = os.path.join(folder, "terms")
    terms.write.mode("error").parquet(terms_path)
    model = fit_tfidf_classifier(train, spark.read.parquet(terms_path))
    model.write().save(os.path.join(folder, "model"))
    return folder


def stream_score_articles(spark: SparkSession, data_dir: str, folder: str | None = None,
                          model_folder: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Score the chunks of arriving articles with a saved classifier and append
    ``doc_id, chunk_id, label, score`` once per chunk. Without ``model_folder`` a classifier
    is first fitted on the training chunks and saved."""
    root = folder or work_path(spark, "stream_scores")
    if model_folder is None:
        model_folder = train_chunk_classifier(spark, data_dir, os.path.join(root, "classifier"))
    model = load_tfidf_model(model_folder)
    scored = score_stream(chunk_stream(spark, data_dir, files_per_trigger=files_per_trigger),
                          model).select("doc_id", "chunk_id", "label", "score")
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_to_table(scored, table, checkpoint)
    return spark.read.parquet(table).select("doc_id", "chunk_id", "label", "score")


# Reference SQL (DuckDB dialect): the streamed tables equal these batch results.
STREAM_INGEST_ARTICLES_SQL = "WITH " + CORPUS_SQL + """
SELECT doc_id, label, source, text, title, subject, date FROM corpus"""

STREAM_LABEL_COUNTS_DAILY_SQL = """
SELECT label, CAST(ingested_at AS DATE) AS day, count(*) AS n_articles FROM (
  SELECT DISTINCT article_id, 1 AS label, ingested_at FROM real_news
  UNION ALL SELECT DISTINCT article_id, 0, ingested_at FROM fake_news)
GROUP BY ALL"""

STREAM_CHUNK_TABLE_SQL = "WITH " + CHUNKS_SQL + """
SELECT doc_id, chunk_id, label, text FROM chunks"""
