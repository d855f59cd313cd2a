"""Nearest neighbours against the distances of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlake.llm.neighbours import Forest, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _all_pairs(vectors, queries, k):
    out = {}
    for q in queries:
        far = sorted((float(np.sqrt(np.square(v - vectors[q]).sum())), i) for i, v in vectors.items() if i != q)
        out[q] = far[:k]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_distances(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    values = (centres[rng.integers(0, 30, 4000)] + 0.4 * rng.normal(size=(4000, 12))).astype(np.float32)
    values[1500:2800] = values[1500]  # a third of all rows are copies
    vectors = dict(enumerate(values.astype(np.float64)))
    rows = spark.createDataFrame([(i, v.tolist(), None) for i, v in vectors.items()], SCHEMA).repartition(5)
    want = _all_pairs(vectors, range(0, 4000, 50), 10)
    for options in ({}, {"sample_rows": 600, "block_queries": 30}):
        got = _found(nearest_neighbours(rows, F.col("vec_id") % 50 == 0, **options))
        assert got.keys() == want.keys() and all(len(near) == 10 for near in got.values())
        assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
        for q in (1500, 2000):  # ties between copies go to the smallest ids, the query left out
            assert got[q] == [(0.0, i) for i in range(1500, 1511) if i != q][:10]


def test_queue_opens_all_leaves_in_order():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(500, 5))
    forest = Forest(sample, trees=3, leaf_rows=20)
    leaves = list(forest.search(sample[7]))
    assert len(leaves) == len(set(leaves)) == 3 << forest.depth
    assert set(leaves[:3]) == set(enumerate(forest.leaves(sample[7:8])[:, 0].tolist()))
    assert np.allclose(forest.share.sum(axis=1), 1)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0], None), (1, [1.0, 0.0], None), (2, [0.0, 2.0], ""), (None, [1.0, 0.0], ""),
            (100, None, ""), (3, [0.0, 0.0], ""), (4, [None, 1.0], ""), (5, [nan, 1.0], ""), (200, [inf, 1.0], ""), (300, [], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    query = F.col("vec_id") % 100 == 0
    assert _found(nearest_neighbours(table, query)) == {0: [(0.0, 1), (5 ** 0.5, 2)]}
    assert nearest_neighbours(table.where("vec_id = 0"), query).count() == 0
    assert nearest_neighbours(table.where("vec_id = 1"), query).count() == 0
    assert nearest_neighbours(table.where("false"), query).count() == 0
    with pytest.raises(Exception, match="differ in length"):
        nearest_neighbours(table.union(spark.createDataFrame([(9, [1.0], "")], SCHEMA)), query).count()
