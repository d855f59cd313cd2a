"""Duplicate texts and keyed upserts.

Equal texts are found by grouping on a SHA-256 digest together with the text length, so the
shuffle moves a fixed 40 bytes per row instead of the text itself. Two different texts would
have to collide in SHA-256 to be merged, which no one has ever produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest(c: Column | str) -> Column:
    """A fixed-size stand-in for exact text equality: ``struct(sha256, length)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(F.sha2(col, 256).alias("sha256"), F.length(col).alias("chars"))


def copy_groups(df: DataFrame, text: str = "text", key: str = "doc_id",
                label: str = "label") -> DataFrame:
    """Groups of at least two rows with equal text: smallest key, size and per-class sizes."""
    return (df.where(F.col(text).isNotNull()).groupBy(text_digest(text).alias("_digest"))
            .agg(F.min(key).alias("first_doc_id"), F.count(F.lit(1)).alias("n_docs"),
                 F.count(F.when(F.col(label) == 1, 1)).alias("n_real"),
                 F.count(F.when(F.col(label) == 0, 1)).alias("n_fake"))
            .where(F.col("n_docs") >= 2).drop("_digest"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (exact repeats collapse to one).

    An aggregate rather than a window: each task first keeps its own latest row per key, so a
    key delivered very many times never gathers all its rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}") for c in rest]) \
        .select(*df.columns)


def upsert_by_key(base: DataFrame, updates: DataFrame, key: str, order_col: str) -> DataFrame:
    """Insert new keys and replace existing ones by the latest update row of that key.

    The anti join lets adaptive execution broadcast the update keys when the batch turns out to
    be small at run time, and shuffle both sides otherwise. Merging the same updates twice
    gives the same table.
    """
    latest = latest_per_key(updates, [key], order_col)
    kept = base.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*base.columns))
