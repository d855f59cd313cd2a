"""Profiles and counts: column profile, category counts, class balance, redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ``table, column, type, non_null, rows``, from a single aggregate."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    long_form = counts.unpivot(["_rows"], [f"_c{i}" for i in range(len(fields))], "_slot",
                               "non_null")
    name_of = F.lit(None).cast("string")
    type_of = F.lit(None).cast("string")
    for i, f in enumerate(fields):
        hit = F.col("_slot") == f"_c{i}"
        name_of = F.when(hit, F.lit(f.name)).otherwise(name_of)
        type_of = F.when(hit, F.lit(f.dataType.simpleString())).otherwise(type_of)
    return long_form.select(F.lit(table).alias("table"), name_of.alias("column"),
                            type_of.alias("type"), F.col("non_null").cast("long"),
                            F.col("_rows").cast("long").alias("rows"))


def category_counts(df: DataFrame, col: str = "subject", by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null category value, compared as exact strings."""
    return (df.where(F.col(col).isNotNull()).groupBy(*by, col)
            .agg(F.count(F.lit(1)).alias("n")))


def label_balance(df: DataFrame, columns: Sequence[str], label: str = "label") -> DataFrame:
    """Per class: rows, and the non-null count of each listed column."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count(F.col(c)).alias(c) for c in columns])


def redeliveries(df: DataFrame, key: str = "article_id") -> DataFrame:
    """Keys stored more than once, with the number of stored copies."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def preview(df: DataFrame, cols: Sequence[str], n: int = 5, order_by: str = "doc_id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-k, not a full sort)."""
    return df.select(*cols).orderBy(order_by).limit(n)
