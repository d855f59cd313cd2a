"""Approximate nearest neighbours: a forest of random-projection trees and an exact reranking.

The trees are fitted on a bounded sample: every level of a tree projects vectors on one random
direction, and every node splits at its sample's median. A query searches all trees through one
priority queue, nearest leaves first, until they hold a share of the sample that is measured to
reach the wanted recall. Every vector of the table is then routed to its leaves where it lies, and
compared with the queries that opened them. Vectors are never shuffled; queries reach them in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.llm.common import read_table, written
from textlake.session import ship_package

TREES = 8
#: Vectors that the trees are fitted on and the search is measured on, drawn by a hash of their ids.
SAMPLE_ROWS = 20_000
#: Sample vectors in a leaf.
LEAF_ROWS = 100
RECALL = 0.95
#: Queries that are sent to all tasks at once; more queries take further passes over the vectors.
BLOCK_QUERIES = 20_000


class Forest:
    """Random-projection trees of equal depth over a sample, as arrays by tree and node."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.depth = max(len(sample) // leaf_rows, 1).bit_length() - 1
        size = sample.shape[1]
        # Directions of one tree are at right angles, as far as there are dimensions for it.
        self.directions = np.stack([np.hstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in
                                               range(-(-self.depth // size))] or [np.zeros((size, 0))])[:, :self.depth]
                                    for _ in range(trees)])
        self.cuts = np.zeros((trees, 1 << self.depth))  # by heap number: the root is 1
        self.share = np.zeros((trees, 1 << self.depth))  # of the sample in each leaf
        for tree, projected in enumerate(self._projected(sample)):
            node = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                order = np.lexsort((projected[:, level], node))
                starts = np.searchsorted(node[order], np.arange(1 << level, 2 << level))
                sizes = np.diff([*starts, len(node)])
                middle = np.minimum(starts + sizes // 2, len(node) - 1)
                self.cuts[tree, 1 << level:2 << level] = projected[order[middle], level]
                node = 2 * node + (projected[:, level] >= self.cuts[tree, node])
            self.share[tree] = np.bincount(node - (1 << self.depth), minlength=1 << self.depth) / len(sample)

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        return np.matmul(vectors, self.directions)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, by tree and vector."""
        projected = self._projected(vectors)
        node = np.ones(projected.shape[:2], np.int64)
        for level in range(self.depth):
            node = 2 * node + (projected[:, :, level] >= np.take_along_axis(self.cuts, node, 1))
        return node - (1 << self.depth)

    def search(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Leaves ``(tree, leaf)`` of all trees, nearest first.

        One queue holds nodes of all trees by their squared distance to the query, as far as the
        cuts on the way down show it.
        """
        projected = self._projected(query[None])[:, 0].tolist()
        cuts, first = self.cuts.tolist(), 1 << self.depth
        queue = [(0.0, tree, 1) for tree in range(len(cuts))]
        while queue:
            far, tree, node = heappop(queue)
            while node < first:
                beyond = projected[tree][node.bit_length() - 1] - cuts[tree][node]
                near = 2 * node + (beyond >= 0)
                heappush(queue, (far + beyond * beyond, tree, near ^ 1))
                node = near
            yield tree, node - first

    def opened(self, query: np.ndarray, budget: float) -> np.ndarray:
        """Which leaves a search opens until they hold ``budget`` of the sample, counted by tree."""
        found = np.zeros(self.share.shape, bool)
        for tree, leaf in self.search(query):
            found[tree, leaf] = True
            budget -= self.share[tree, leaf]
            if budget <= 0:
                break
        return found

    def budget(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
        """The smallest budget with which ``queries`` sample vectors find ``recall`` of their ``k``
        nearest neighbours in the sample."""
        leaves, needed = self.leaves(sample), []
        for i in range(0, len(sample), max(1, len(sample) // queries)):
            far = np.square(sample - sample[i]).sum(axis=1)
            far[i] = np.inf
            near = np.argsort(far, kind="stable")[:min(k, len(sample) - 1)]
            spent, at = 0.0, np.full(self.share.shape, np.inf)
            for tree, leaf in self.search(sample[i]):
                spent += self.share[tree, leaf]
                at[tree, leaf] = spent
            needed.extend(at[np.arange(len(at))[:, None], leaves[:, near]].min(axis=0))
        needed.sort()
        return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column without nulls, as rows of doubles."""
    if len(np.unique(np.diff(column.offsets.to_numpy()))) > 1:
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Nearest:
    """The ``k`` nearest vectors so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, opened: np.ndarray, k: int):
        self.ids, self.vectors, self.opened, self.k = ids, vectors, opened, k
        self.length = np.square(vectors).sum(axis=1)
        self.found = np.full((len(ids), k), -1, np.int64)
        self.score = np.full((len(ids), k), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, step: int = 256) -> None:
        """Compare the queries with the vectors in the leaves that they opened."""
        # Of equal vectors, only the k + 1 smallest ids can be among the nearest of any query.
        value = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, value))
        order = order[np.concatenate([[True], (np.diff(value[order]) != 0) | (np.diff(ids[order]) != 0)])]
        value = value[order]
        order = order[np.arange(len(value)) - np.searchsorted(value, value) <= self.k]
        ids, vectors, leaves = ids[order], vectors[order], leaves[:, order]
        length = np.square(vectors).sum(axis=1)
        groups = [(tree, leaf, np.flatnonzero(row == leaf)) for tree, row in enumerate(leaves) for leaf in np.unique(row)]
        for start in range(0, len(self.ids), step):
            part = slice(start, start + step)
            queries, opened = self.vectors[part], self.opened[part]
            far = np.full((len(queries), len(ids)), np.inf)
            for tree, leaf, rows in groups:
                asking = np.flatnonzero(opened[:, tree, leaf])
                if len(asking):
                    far[np.ix_(asking, rows)] = (self.length[part][asking, None] + length[rows]
                                                 - 2 * (queries[asking] @ vectors[rows].T))
            far[self.ids[part, None] == ids] = np.inf
            # The product rounds, so whatever may be among the nearest is measured again.
            slack = 1e-12 * (self.length[part] + length.max(initial=0))
            kth = np.square(self.score[part, -1])
            if len(ids) > self.k:
                kth = np.minimum(kth, np.partition(far, self.k - 1, axis=1)[:, self.k - 1])
            query, row = np.nonzero((far <= (kth + 2 * slack)[:, None]) & (far < np.inf))
            score = np.sqrt(np.square(queries[query] - vectors[row]).sum(axis=1))
            self._merge(start, query, ids[row], score)

    def _merge(self, start: int, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        touched = np.unique(query) + start
        if not len(touched):
            return
        old = np.repeat(touched, self.k)
        query = np.concatenate([old, query + start])
        ids = np.concatenate([self.found[touched].ravel(), ids])
        score = np.concatenate([self.score[touched].ravel(), score])
        order = np.lexsort((score, ids, query))  # of rows that share an id, the nearest
        order = order[np.concatenate([[True], (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)])]
        order = order[np.lexsort((ids[order], score[order], query[order]))]
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found[query[best], rank[best]] = ids[best]
        self.score[query[best], rank[best]] = score[best]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_vector`` of the rows that take part."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector_col, lambda x: x != 0)
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(~bad & some, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_vector")))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL, sample_rows: int = SAMPLE_ROWS,
                       block_queries: int = BLOCK_QUERIES, seed: int = 42) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``is_query`` holds: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the Euclidean distance in double precision.

    Equally near rows are ranked by smaller id; a query with fewer candidates gets all of them.
    Rows with a null id take no part, nor do vectors that are null, zero or hold null or
    non-finite components. Vectors of unequal lengths are an error. Rows that repeat an id count
    once for a query and are never their own neighbours. Other columns are ignored; an empty table
    gives no rows. ``recall`` is measured on the sample, whose neighbours lie further apart than
    those of the whole table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    usable = _usable(vectors, id_col, vector_col)
    drawn = usable.orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(sample_rows).toArrow()
    if not drawn.num_rows:
        return spark.createDataFrame([], schema)
    sample = _matrix(drawn.column("_vector").combine_chunks())
    forest = Forest(sample, seed=seed)
    budget = forest.budget(sample, k, recall)
    shared = spark.sparkContext.broadcast(forest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [np.packbits(shared.value.opened(v, budget)).tobytes() for v in _matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(opened, pa.binary())], ["_id", "_vector", "_opened"])

    # is_query may name any column of the table, so it is applied before the columns are chosen.
    asked = _usable(vectors.where(is_query), id_col, vector_col).dropDuplicates(["_id"])
    queries = written(asked.mapInArrow(
        search, asked.withColumn("_opened", F.lit(None).cast("binary")).schema), "neighbour_queries")
    blocks = -(-queries.count() // block_queries)
    if not blocks:
        return spark.createDataFrame([], schema)
    found = [_nearest_in_block(usable, queries.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == b), shared, k)
             for b in range(blocks)]
    near = found[0]
    for more in found[1:]:
        near = near.union(more)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest_in_block(usable: DataFrame, queries: DataFrame, forest, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the nearest vectors that each task has for the given queries."""
    block = queries.toArrow().combine_chunks()
    bits = np.frombuffer(b"".join(block.column("_opened").to_pylist()), np.uint8).reshape(block.num_rows, -1)
    sent = usable.sparkSession.sparkContext.broadcast(
        (block.column("_id").to_numpy(), _matrix(block.column("_vector").combine_chunks()), bits))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, bits = sent.value
        shape = forest.value.share.shape
        near = Nearest(ids, vectors, np.unpackbits(bits, axis=1, count=shape[0] * shape[1]).astype(bool)
                       .reshape(len(ids), *shape), k)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                near.add(batch.column(0).to_numpy(), rows, forest.value.leaves(rows))
        query, place = np.nonzero(near.score < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[query], near.found[query, place], near.score[query, place])],
                                         ["query_id", "vec_id", "score"])

    return usable.mapInArrow(compare, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every hundredth one, among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
