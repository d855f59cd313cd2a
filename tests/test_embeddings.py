"""Word-vector features on small hand-built rows against plain Python, with the vector table
both broadcast and shuffled (so that the salted null keys of empty rows and padding are used)."""

from __future__ import annotations

import pytest

from textlake.operators.embeddings import coverage, flatten_last, max_pool

VECTORS = [("cat", [1.0, -2.0]), ("dog", [0.5, 3.0]), ("emu", None), ("the", [-1.0, -1.0])]
ROWS = [
    (1, 0, ["the", "cat", "unknown", "the"]),
    (2, 0, []),
    (3, 0, None),
    (4, 0, ["dog", "emu", "dog"]),
]


def _vec(word):
    found = dict(VECTORS).get(word)
    return found if found is not None else [0.0, 0.0]


@pytest.fixture(params=["10485760", "-1"], ids=["broadcast", "shuffled"])
def frames(spark, request):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    rows = spark.createDataFrame(ROWS, "doc_id long, chunk_id int, tokens array<string>")
    vectors = spark.createDataFrame(VECTORS, "word string, vector array<float>")
    yield rows, vectors
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_max_pool(frames):
    rows, vectors = frames
    got = {r["doc_id"]: r["features"] for r in
           max_pool(rows, vectors, ["doc_id", "chunk_id"], dim=2).collect()}
    for doc, _, toks in ROWS:
        vecs = [_vec(t) for t in (toks or [])] or [[0.0, 0.0]]
        assert got[doc] == [max(v[i] for v in vecs) for i in range(2)]


def test_max_pool_keeps_no_table_of_all_words(frames):
    rows, vectors = frames
    plan = max_pool(rows, vectors, ["doc_id", "chunk_id"], dim=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def test_flatten_last(frames):
    rows, vectors = frames
    got = {r["doc_id"]: r["features"] for r in
           flatten_last(rows, vectors, ["doc_id", "chunk_id"], positions=3, dim=2).collect()}
    for doc, _, toks in ROWS:
        last = ([None] * 3 + list(toks or []))[-3:]
        assert got[doc] == [x for t in last for x in _vec(t)]


def test_coverage(frames):
    rows, vectors = frames
    (got,) = coverage(rows, vectors, []).collect()
    words = [t for _, _, toks in ROWS for t in (toks or [])]
    covered = [t for t in words if dict(VECTORS).get(t) is not None]
    assert (got["n_tokens"], got["n_covered"]) == (len(words), len(covered))
