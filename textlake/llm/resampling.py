"""Importance resampling: draw the documents that look most like a target corpus.

Runs of words are hashed into buckets. An array of log ratios says for every bucket how much more
common it is in the target than in the documents, and a document weighs the mean over its runs.
Noise that depends on the document's id turns the highest scores into a weighted draw without
replacement. The scores are ranked by a distributed radix sort, digit by digit from the least
significant: blocks of rows count their digits, prefix sums over all blocks give each row its place,
and the next pass takes blocks of equal size from there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.llm.common import join_rows, read_table, row_keys, written
from textlake.llm.decontaminate import split_words
from textlake.session import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Bits of a digit, and rows that a task places at once.
DIGIT_BITS, BLOCK_ROWS = 11, 1_000_000


def feature_buckets(words: list[bytes], max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``max_words`` words, repeats included."""
    runs = words + [b" ".join(run) for n in range(2, max_words + 1) for run in zip(*(words[i:] for i in range(n)))]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def hash_features(docs: DataFrame, text_col: str = "text", max_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``_words``, their number, and ``_buckets`` in place of ``text_col``."""
    ship_package(docs.sparkSession)
    rest = [c for c in docs.columns if c != text_col]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                words = [split_words(t.as_py()) for t in part.column(part.num_columns - 1)]
                found = [feature_buckets(w, max_words, buckets) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(map(len, words), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                              pa.array(np.concatenate(found), pa.int32()))],
                    [*rest, "_words", "_buckets"])

    schema = docs.select(*rest, F.lit(0).cast("long").alias("_words"), F.array().cast("array<int>").alias("_buckets")).schema
    return docs.select(*rest, text_col).mapInArrow(hashed, schema)


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in ``target`` over that in ``docs``, rounded down.

    Both tables hold ``_buckets`` lists; every bucket counts once more than it occurs.
    """
    def counts(features: DataFrame) -> list[int]:
        found = dict(features.select(F.explode("_buckets").alias("b")).groupBy("b").count().collect())
        return [found.get(b, 0) for b in range(buckets)]

    own, wanted = counts(docs), counts(target)
    n_own, n_wanted = sum(own) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * n_own / ((s + 1) * n_wanted))) for s, t in zip(own, wanted)])


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` with ``n_features`` and ``weight``, the mean gain rounded down, for ``_buckets``."""
    shared = features.sparkSession.sparkContext.broadcast(gains)
    rest = [c for c in features.columns if c != "_buckets"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            total, size = np.append(0, np.cumsum(shared.value[lists.flatten().to_numpy()]))[ends], np.diff(ends).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(size), pa.array(np.diff(total) // np.maximum(size, 1))],
                                             [*rest, "n_features", "weight"])

    zero = F.lit(0).cast("long")
    return features.select(*rest, "_buckets").mapInArrow(
        weighed, features.select(*rest, zero.alias("n_features"), zero.alias("weight")).schema)


def noise(id_col: str, seed: int = SEED) -> Column:
    """1000 times a Gumbel variate that the seed and the row's id fix, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(unit)))


def radix_ranks(rows: DataFrame, keys: list[Column], name: str = "rank", digit_bits: int = DIGIT_BITS,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``name``, their place from 1 in the order of ``keys``.

    Keys are longs without nulls that span less than 2**63 each, the most significant first. Each
    digit takes one stable pass, written before the next one; digits that all rows share take none.
    Rows with equal keys get different ranks. All columns move with every pass, so keep them few.
    """
    columns, names = rows.columns, [f"_key{i}" for i in range(len(keys))]
    # Until the first pass has dealt them out, the rows of a partition are a block.
    place = F.monotonically_increasing_id()
    now = written(rows.select(*columns, *(k.cast("long").alias(n) for k, n in zip(keys, names)), place.alias("_place"))
                  .withColumn("_block", F.shiftright("_place", 33)), "radix_start")
    ranges = now.agg(*(f(n) for n in names for f in (F.min, F.max))).first()
    digits = [(n, ranges[2 * i], shift) for i, n in reversed(list(enumerate(names))) if ranges[0] is not None
              for shift in range(0, (ranges[2 * i + 1] - ranges[2 * i]).bit_length(), digit_bits)]

    def deal(block: pa.Table, starts: pa.Table) -> pa.Table:
        """Places the rows of a block: those of a digit in their order, from where the digit starts."""
        block = block.take(pa.array(np.argsort(block.column("_place").to_numpy())))
        digit = block.column("_digit").to_numpy()
        counts = np.bincount(digit, minlength=1 << digit_bits)
        start = np.zeros(1 << digit_bits, np.int64)
        start[starts.column("_of").to_numpy()] = starts.column("_start").to_numpy()
        order = np.argsort(digit, kind="stable")
        place = np.empty(len(digit), np.int64)
        place[order] = np.arange(len(digit)) + np.repeat(start - np.cumsum(counts) + counts, counts)
        return (block.drop_columns(["_digit", "_place", "_block"]).append_column("_place", pa.array(place))
                .append_column("_block", pa.array(place // block_rows)))

    for key, low, shift in digits:
        digit = F.shiftright(F.col(key) - F.lit(low), shift).bitwiseAND((1 << digit_bits) - 1).cast("int")
        dealt = now.withColumn("_digit", digit)
        counts = dealt.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # over the digits alone
        first = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
            "_digit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(
            F.broadcast(first), "_digit").select(F.col("_digit").alias("_of"), F.col("_block").alias("_in"), (F.col("_first") + F.col("_earlier")).alias("_start"))
        now = written(dealt.groupBy("_block").cogroup(starts.groupBy("_in")).applyInArrow(
            deal, now.drop("_place", "_block").withColumns({"_place": F.lit(0).cast("long"), "_block": F.lit(0).cast("long")})
            .schema), "radix_pass")
    if not digits:  # all keys are equal: any order will do, as long as places are dense
        now = _numbered(now)
    return now.select(*columns, (F.col("_place") + 1).alias(name))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with dense places, in the order of their blocks."""
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # over the blocks alone
    sizes = rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(sizes), "_block").withColumn(
        "_place", F.col("_first") + F.col("_place").bitwiseAND((1 << 33) - 1))


def importance_ranks(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text", max_words: int = 1, buckets: int = BUCKETS,
                     min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
                     digit_bits: int = DIGIT_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred with the highest scores
    are drawn and ranked from 1, equal scores by smaller id, null ids last; the rank of all others
    is null. ``id_col`` holds integers. Null texts have no words; a text without words weighs 0.
    Repeated rows have equal scores and ranks of their own. Other columns are ignored; an empty
    table gives no rows.
    """
    features = written(hash_features(docs.select(F.col(id_col).cast("long").alias("_id"), text_col), text_col,
                                     max_words, buckets), "bucket_features")
    wanted = hash_features(target.select(target_text_col), target_text_col, max_words, buckets)
    scored = written(weigh(features, bucket_gains(features, wanted, buckets))
                     .withColumn("score", F.col("weight") + noise("_id", seed)), "importance_scores")
    long_enough = scored.where(F.col("_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    number = F.coalesce("_id", F.lit(0))
    ranked = radix_ranks(long_enough, [-F.col("score"), F.isnull("_id").cast("long"), F.shiftright(number, 32),
                                       number.bitwiseAND(0xFFFFFFFF)], digit_bits=digit_bits, block_rows=block_rows)
    every = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("_id").alias(id_col), "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn to match ``target``, whole and with all their columns.

    Takes the options of :func:`importance_ranks`. Rows that share an id stay if one is drawn.
    """
    drawn = importance_ranks(docs, target, id_col, **options).where(F.col("rank").isNotNull())
    kept = written(drawn.select(*row_keys(id_col)).distinct(), "drawn_documents")
    k1, k2 = row_keys(F.col(id_col).cast("long"))
    held = docs.select(F.struct(*docs.columns).alias("_row"), k1, k2)
    return join_rows(held, kept, ["_k1", "_k2"], "left_semi").select("_row.*")


def document_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` to match the ``benchmark`` texts, and rank them."""
    return importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
