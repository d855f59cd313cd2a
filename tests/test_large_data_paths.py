"""Paths that only large inputs take give the same results, forced here with small limits."""

from textlake.operators.ranking import kth_cutoffs
from textlake.plans import corpus_jobs
from pyspark.sql import functions as F


def test_cutoffs_over_the_whole_range_of_longs(spark):
    keys = sorted({s * ((1 << 63) - 1 - i * i) for i in range(40) for s in (1, -1)} | set(range(-20, 20)))
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for rank in (1, 17, 60, len(keys)):
        found = kth_cutoffs(rows, ["key"], {None: rank}, F.col("key"), buckets=8, exact_rows=2)
        assert found[None] == (keys[rank - 1],)


def test_stop_words_by_join(spark, sf0001, monkeypatch):
    small = {r.doc_id: r.tokens for r in corpus_jobs.remove_stop_words(spark, sf0001).collect()}
    monkeypatch.setattr(corpus_jobs, "STOP_LIST_LITERAL_LIMIT", 0)
    assert {r.doc_id: r.tokens for r in corpus_jobs.remove_stop_words(spark, sf0001).collect()} == small
