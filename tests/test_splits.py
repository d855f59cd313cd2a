"""Exact order statistics and splits on hand-built keys, checked against sorting in Python.

Small ``exact_rows`` and ``buckets`` force several rounds of histogram refinement; one group
holds most rows and many rows share a radix value, so refinement must stop on ties.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from textlake.operators.corpus import project_corpus
from textlake.operators.ranking import at_or_below, kth_cutoffs, radix_stats
from textlake.operators.splits import holdout_complement, sample_exact, stratified_split, tail_split


def _md5(seed, key):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def test_kth_cutoffs_with_refinement(spark):
    rows = [(i, 0 if i % 3 else 1) for i in range(1, 1201)]
    df = spark.createDataFrame(rows, "k long, g int").repartition(7)
    radix = (F.col("k") / 25).cast("long")
    ranks = {0: 517, 1: 1}
    got = kth_cutoffs(df, ["k"], ranks, radix, group_col="g", buckets=4, exact_rows=40)
    for g in (0, 1):
        keys = sorted(k for k, gg in rows if gg == g)
        assert got[g] == (keys[ranks[g] - 1],)
    stats = radix_stats(df, radix, "g")
    again = kth_cutoffs(df, ["k"], {0: 517, 1: 1}, radix, group_col="g", buckets=4,
                        exact_rows=40, stats=stats)
    assert again[0] == got[0] and again[1] == got[1]
    flag = at_or_below(got, ["k"], "g")
    counts = {r["g"]: r["n"] for r in
              df.where(flag).groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 517, 1: 1}


def test_sample_exact_matches_md5_order_under_any_partitioning(spark):
    keys = list(range(10, 1010, 3))
    want = set(sorted(keys, key=lambda k: (_md5(100, k), k))[:round(0.8 * len(keys))])
    for parts in (1, 5):
        df = spark.createDataFrame([(k,) for k in keys], "doc_id long").repartition(parts)
        got = sample_exact(df, 0.8, 100, ["doc_id"]).collect()
        assert {r["doc_id"] for r in got if r["split"] == "train"} == want
        assert len(got) == len(keys)


def test_stratified_split_quotas(spark):
    rows = [(k, 1 if k % 4 == 0 else 0) for k in range(1, 203)]
    df = spark.createDataFrame(rows, "doc_id long, label int")
    got = stratified_split(df, 0.1, 42, ["doc_id"]).collect()
    test = [r for r in got if r["split"] == "test"]
    assert len(test) == 21
    ones = sum(1 for _, lab in rows if lab == 1)
    zeros = len(rows) - ones
    kept = {lab: sum(1 for r in got if r["split"] == "train" and r["label"] == lab)
            for lab in (0, 1)}
    assert sum(kept.values()) == len(rows) - 21
    assert abs(kept[1] - ones * 181 / 202) < 1 and abs(kept[0] - zeros * 181 / 202) < 1
    for lab in (0, 1):
        members = sorted((k for k, lb in rows if lb == lab), key=lambda k: (_md5(42, k), k))
        chosen = {r["doc_id"] for r in got if r["split"] == "train" and r["label"] == lab}
        assert chosen == set(members[:kept[lab]])


def test_tail_split_keeps_last_share(spark):
    keys = [5, 1, 9, 7, 3, 11, 2, 8, 6, 4]
    df = spark.createDataFrame([(k,) for k in keys], "doc_id long")
    got = {r["doc_id"]: r["split"] for r in tail_split(df, 0.3, "doc_id").collect()}
    assert sorted(k for k, s in got.items() if s == "validation") == [8, 9, 11]


def test_rows_outside_a_sample(spark):
    df = spark.createDataFrame([(i, i % 2, "t", "x") for i in range(6)], "doc_id long, label int, text string, title string")
    rest = holdout_complement(df, df.where("doc_id < 4"))
    assert sorted(map(tuple, project_corpus(rest).select("doc_id", "label", "text").collect())) == [(4, 0, "t"), (5, 1, "t")]
    assert project_corpus(rest).columns == ["doc_id", "label", "text"]
