"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Fingerprints are routed so that any two within the distance meet: they are cut into blocks, and
each combination of blocks that a pair must share is one routing key. The fingerprints of a key are
sorted by Gray rank, which puts similar ones side by side, and indexed as a tree whose nodes hold
the bits that all fingerprints below them share. A search adds up the differing bits on its way
down and drops a whole group once they exceed the distance. Each key returns a spanning forest of
its links, never all pairs, and components are joined up across keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textlake.llm.common import connected_components, read_table, routing_masks, written
from textlake.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one routing key that a task compares at once; larger keys are dealt in pairs
#: of parts.
PART_ROWS = 20_000
FANOUT = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text; 0 if it has no word.

    A-Z are lower-cased, words are split at ASCII white space, and shingles are hashed with
    XXH64, seed 42. A text shorter than a shingle is hashed as a whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (signed 64-bit) of every row; null text counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("fingerprint"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             [id_col, "fingerprint"])

    return rows.mapInArrow(hashed, rows.select(id_col).schema.add("fingerprint", "long"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Each value's place in the sequence of Gray codes, in which neighbours differ by one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order; each node holds what its group shares."""

    def __init__(self, ordered: np.ndarray):
        every = np.full(len(ordered), ~np.uint64(0))
        levels = [(ordered, every)]
        while len(levels[-1][0]) > 1:
            pattern, shared = levels[-1]
            starts = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & shared, starts)
            zeros = np.bitwise_and.reduceat(~pattern & shared, starts)
            levels.append((ones, ones | zeros))
        # A node keeps only the bits that its parent doesn't have.
        self.levels = [(p, s & ~np.repeat(above[1], FANOUT)[:len(s)])
                       for (p, s), above in zip(levels, levels[1:])] + levels[-1:]

    def near(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the queries and of the fingerprints within ``max_bits`` of them."""
        pattern, shared = self.levels[-1]
        query = np.repeat(np.arange(len(queries)), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(queries))
        apart = np.bitwise_count((queries[query] ^ pattern[node]) & shared[node])
        for pattern, shared in self.levels[-2::-1]:
            open_ = apart <= max_bits
            query, apart = (np.repeat(x[open_], FANOUT) for x in (query, apart))
            node = (node[open_, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = node < len(pattern)
            query, node, apart = query[inside], node[inside], apart[inside]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & shared[node])
        found = apart <= max_bits
        return query[found], node[found]


def forest(values: np.ndarray, max_bits: int = MAX_BITS, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(value, root)`` that connect all of ``values`` (distinct, unsigned) that chains of
    pairs within ``max_bits`` connect: at most one link for each value."""
    ordered = values[np.argsort(gray_rank(values))]
    index, root = GrayIndex(ordered), np.arange(len(ordered))
    for start in range(0, len(ordered), block):
        a, b = index.near(ordered[start:start + block], max_bits)
        a = a + start
        while True:
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            if np.array_equal(high, low):
                break
            np.minimum.at(root, high, low)
            while not np.array_equal(root, root[root]):
                root = root[root]
    linked = root != np.arange(len(root))
    return ordered[linked], ordered[root[linked]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint`` that connect every two
    values within ``max_bits``, directly or through others."""
    ship_package(distinct.sparkSession)
    keys = F.array(*[F.struct(F.lit(i).alias("route"), F.col("fingerprint").bitwiseAND(mask).alias("bits"))
                     for i, mask in enumerate(routing_masks(max_bits, 2 * max_bits or 1))])
    routed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    large = (routed.groupBy("route", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part_rows)
             .select("route", "bits", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (routed.join(large, ["route", "bits"], "left")
             .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .withColumn("part", F.coalesce(part, F.lit(0)))
             .select("route", "bits", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), "fingerprint"))
    group = ["route", "bits", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            found = [forest(rows[i:j, 4].view(np.uint64).copy(), max_bits)
                     for i, j in zip(starts, ends) if j - i > 1]
            a, b = (np.concatenate([np.empty(0, np.uint64), *(f[k] for f in found)]) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            same = (rows[:, :4] == rows[-1, :4]).all(axis=1)
            last = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
            if last:  # the groups before the last one are complete
                yield links(np.concatenate([*held, rows[:last]]))
                held = []
            elif held and (held[-1][-1, :4] != rows[0, :4]).any():
                yield links(np.concatenate(held))
                held = []
            held.append(rows[last:])
        if held:
            yield links(np.concatenate(held))

    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every row: the smallest
    id among all documents that chains of fingerprints within ``max_bits`` reach.

    Null and empty texts have fingerprint 0 and link like any other. Rows with a null id get a
    component, but its id is null only if no member has one. Repeated rows stay; an empty table
    gives an empty result; columns other than the id and text are not read.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"))
    component = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.select("fingerprint", "component").join(least, "component").drop("component")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    """A signed 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
