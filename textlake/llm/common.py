"""Helpers shared by the corpus operators: table readers, written intermediate tables and
connected components."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.session import ensure_checkpoint_dir, work_path

#: White space that separates words: the space and the control characters from tab to return.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, on whatever file system it lies."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps scan the table instead of repeating the work, and a lost executor costs no more
    than the read of its files.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def row_keys(*columns: str | Column) -> tuple[Column, Column]:
    """Two 64-bit hashes, ``_k1`` and ``_k2``, that identify a row by the values of ``columns``.

    They are never null, so rows with null ids can be joined back, and equal rows share them.
    """
    return (F.xxhash64(*columns).alias("_k1"),
            F.xxhash64(F.lit("second key"), *columns).alias("_k2"))


def words(text: Column) -> Column:
    """The words of a text, split at ``SPACE``; null text gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def exploded(df: DataFrame, array: Column, name: str) -> DataFrame:
    """``df`` with a row and a column ``name`` for each item of ``array``, whose items are never null.

    Before a plain explode, Spark filters out empty arrays, and works out every array once more to do so.
    An outer explode is not preceded by that filter."""
    return df.select("*", F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


#: Rows of a small table that may be broadcast; its columns must be keys or short lists.
BROADCAST_ROWS = 500_000


def join_rows(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``large`` joined with ``small``, a written table with one row per key.

    ``small`` is counted first: up to ``BROADCAST_ROWS`` rows are broadcast, so that wide texts in
    ``large`` stay where they are; beyond that both sides are shuffled. The result is the same.
    """
    return large.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, keys, how)


def routing_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed 64-bit masks such that any two values that differ in at most ``max_bits`` bits agree
    under at least one: every choice of all but ``max_bits`` of ``blocks`` runs of bits."""
    runs = [range(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]
    masks = [sum(1 << bit for run in kept for bit in run) for kept in combinations(runs, blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a``, ``b``; longs or strings), where the
    component is its smallest node.

    Alternates two steps until the edges no longer change: link every larger neighbour of a node
    to the node's smallest neighbour, then link every smaller neighbour to the smallest. Each
    round is a grouped minimum and a join, never a list of neighbours, so a node with millions
    of edges doesn't gather in one task; the driver sees one count and checksum per round.
    Raises ``RuntimeError`` when ``max_rounds`` are not enough.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where(F.col("a") != F.col("b")).distinct().checkpoint())
    before = state(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where(F.col("a") != F.col("b")).union(low.select("a", F.col("m").alias("b"))))
        current = small.distinct().checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
