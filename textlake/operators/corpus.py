"""Labelled corpus operators: label a feed, union the feeds, drop redeliveries, split the
publisher prefix off wire texts, project and add a prediction slot.

The corpus is deduplicated with one shuffle on the article key. Everything per document that
follows (chunking, cleaning, per-document aggregates) reuses that hash partitioning, so no later
step has to move the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import PREFIX_SEPARATOR, body_after_prefix, source_prefix

REAL, FAKE = 1, 0
CORPUS_COLUMNS = ("doc_id", "label", "source", "text", "title", "subject", "date")


def with_label(df: DataFrame, value: int, name: str = "label") -> DataFrame:
    """Tag every row of a source with its class."""
    return df.withColumn(name, F.lit(int(value)))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union by column name; duplicates are kept and absent columns are filled with null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def split_source_prefix(df: DataFrame, sep: str = PREFIX_SEPARATOR, text: str = "text",
                        source: str = "source", only_label: int | None = None) -> DataFrame:
    """Split text at the first separator into publisher (``source``) and body.

    The body keeps its leading space; with no separator both hold the whole text; null stays
    null. The match is unanchored, so a later " -" in an undated text still splits it. With
    ``only_label`` set, other rows keep their text and get a null source.
    """
    src = source_prefix(F.col(text), sep)
    body = body_after_prefix(F.col(text), sep)
    if only_label is not None:
        hit = F.col("label") == F.lit(only_label)
        src = F.when(hit, src)
        body = F.when(hit, body).otherwise(F.col(text))
    return df.withColumn(source, src).withColumn(text, body)


def deduplicate(df: DataFrame, key: str = "article_id") -> DataFrame:
    """Drop exact redeliveries. Copies of a key are identical rows, so any one of them may stay.

    Only the key is compared: columns that a job does not use are neither read nor shuffled. One
    shuffle leaves the result hash-partitioned by the key."""
    return df.repartition(key).dropDuplicates([key])


def label_feeds(real: DataFrame, fake: DataFrame) -> DataFrame:
    """Both feeds with their class: 1 for the wire feed, 0 for the fabricated one."""
    return union_sources(with_label(real, REAL), with_label(fake, FAKE))


def build_corpus(real: DataFrame, fake: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """One row per distinct article: ``doc_id, label, source, text, title, subject, date``.

    The two feeds never share an article id, so deduplicating their union is the same as
    deduplicating each. Only wire texts lose their publisher prefix, because it gives the class
    away; fabricated texts keep their text and have a null source.
    """
    rows = deduplicate(label_feeds(real, fake), "article_id")
    rows = rows.withColumnRenamed("article_id", "doc_id")
    rows = split_source_prefix(rows, only_label=REAL)
    cols = list(CORPUS_COLUMNS) + (["ingested_at"] if keep_ingested_at else [])
    return rows.select(*cols)


def project_corpus(df: DataFrame) -> DataFrame:
    """Keep the model-facing columns ``doc_id, text, label``."""
    return df.drop("date", "source", "subject", "title", "ingested_at")


def with_prediction_slot(df: DataFrame, after: str = "label", name: str = "predicted") -> DataFrame:
    """Add an all-null boolean prediction column directly after ``after``."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(F.lit(None).cast("boolean").alias(name))
    return df.select(*cols)
