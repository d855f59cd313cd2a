"""Shared stages of the jobs: corpus, 80/20 article split, 500-word clean chunks.

Every job takes the folder that holds the feed tables. The article split is computed on the
article keys alone (two small counting jobs), then applied to the corpus as a comparison, so the
only shuffle of the text is the one that drops redeliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators.chunks import chunk_words, clean_chunks
from textlake.operators.corpus import build_corpus, label_feeds
from textlake.operators.splits import sample_exact
from textlake.session import work_path
from textlake.sources.feeds import read_feeds

HOLDOUT_SEED = 100
TRAIN_SHARE = 0.8
CHUNK_WORDS = 500


def corpus(spark: SparkSession, data_dir: str, keep_ingested_at: bool = False) -> DataFrame:
    """The labelled corpus, one row per distinct article, wire prefixes split off."""
    real, fake = read_feeds(spark, data_dir)
    return build_corpus(real, fake, keep_ingested_at=keep_ingested_at)


def corpus_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, label`` of every distinct article; reads only the key column of the feeds."""
    real, fake = read_feeds(spark, data_dir)
    return (label_feeds(real.select("article_id"), fake.select("article_id"))
            .select(F.col("article_id").alias("doc_id"), "label").distinct())


def split_corpus(spark: SparkSession, data_dir: str, frac: float = TRAIN_SHARE,
                 seed: int = HOLDOUT_SEED, keep_ingested_at: bool = False) -> DataFrame:
    """The corpus with ``split``: ``round_half_even(frac * N)`` articles by seeded md5 are
    ``train``, the rest ``holdout``."""
    return sample_exact(corpus(spark, data_dir, keep_ingested_at), frac, seed, ["doc_id"],
                        keys=corpus_keys(spark, data_dir).select("doc_id"))


def written_corpus(spark: SparkSession, data_dir: str, *columns: str | Column,
                   name: str = "corpus", where: Column | None = None) -> DataFrame:
    """Chosen columns of the split corpus, written once to the shared work folder and read back.

    Jobs that pass over the corpus several times (a fit, then scoring) read this table instead
    of repeating the deduplicating shuffle of the feeds for every pass, and a lost executor
    recomputes at most the read of its own files.
    """
    path = work_path(spark, name)
    rows = split_corpus(spark, data_dir)
    if where is not None:
        rows = rows.where(where)
    rows.select(*columns).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def chunk_table(spark: SparkSession, data_dir: str, n: int = CHUNK_WORDS,
                html_first: bool = False) -> DataFrame:
    """Cleaned chunks ``doc_id, chunk_id, split, label, text`` of both splits (not written)."""
    docs = split_corpus(spark, data_dir).select("doc_id", "split", "label", "text")
    chunks = clean_chunks(chunk_words(docs, n), html_first=html_first)
    return chunks.select("doc_id", "chunk_id", "split", "label", "text")


def write_chunk_table(spark: SparkSession, data_dir: str, path: str | None = None,
                      n: int = CHUNK_WORDS) -> str:
    """Write the clean chunk table partitioned by split; return its path."""
    path = path or work_path(spark, "clean_chunks")
    chunk_table(spark, data_dir, n).write.mode("error").partitionBy("split").parquet(path)
    return path


def read_chunk_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a chunk table written by :func:`write_chunk_table`."""
    return spark.read.parquet(path).select("doc_id", "chunk_id", "split", "label", "text")


def materialized_chunks(spark: SparkSession, data_dir: str, n: int = CHUNK_WORDS) -> DataFrame:
    """The chunk table written once to the shared work folder and read back.

    Later feature jobs scan it several times (splits, vocabulary, encoding); reading the
    written table cuts the lineage and avoids rerunning the text pipeline.
    """
    return read_chunk_table(spark, write_chunk_table(spark, data_dir, n=n))


def train_chunks(spark: SparkSession, data_dir: str, n: int = CHUNK_WORDS) -> DataFrame:
    """Cleaned training chunks only (the split filter prunes holdout partitions when written)."""
    return chunk_table(spark, data_dir, n).where(F.col("split") == "train")


# Reference SQL (DuckDB dialect) for the shared stages, used by the tests to check the jobs.
# RE2 has no Unicode white-space class, so the white-space characters are listed.
WHITESPACE_TOKEN_RE2 = (r"[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                        r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")
WORD_TOKEN_RE2 = r"[^\t\n\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+"
TERM_TOKEN_RE2 = r"[\pL\pN_]{2,}"
CLEAN_OUTSIDE_RE2 = "[^a-zàáâãçèéêìíòóôõùú-]"

CORPUS_SQL = """
feed_rows AS (
  SELECT DISTINCT article_id, 1 AS label, title, text, subject, date FROM real_news
  UNION ALL
  SELECT DISTINCT article_id, 0 AS label, title, text, subject, date FROM fake_news
),
corpus AS (
  SELECT article_id AS doc_id, label,
         CASE WHEN label = 1 THEN CASE WHEN strpos(text, ' -') > 0
              THEN substr(text, 1, strpos(text, ' -') - 1) ELSE text END END AS source,
         CASE WHEN label = 1 AND strpos(text, ' -') > 0
              THEN substr(text, strpos(text, ' -') + 2) ELSE text END AS text,
         title, subject, date
  FROM feed_rows
),
split_corpus AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('100:' || doc_id), doc_id)
                      <= round_even(0.8 * count(*) OVER (), 0)
                 THEN 'train' ELSE 'holdout' END AS split
  FROM corpus
)"""

CHUNKS_SQL = CORPUS_SQL + f""",
raw_words AS (
  SELECT doc_id, label, split, regexp_extract_all(text, '{WHITESPACE_TOKEN_RE2}') AS w
  FROM split_corpus
),
chunks AS (
  SELECT doc_id, CAST(s // 500 AS INTEGER) AS chunk_id, split, label,
         regexp_replace(lower(array_to_string(w[s + 1 : s + 500], ' ')),
                        '{CLEAN_OUTSIDE_RE2}', ' ', 'g') AS text
  FROM raw_words, unnest(generate_series(0, len(w) - 1, 500)) AS g(s)
)"""
