"""Streaming jobs: the streamed tables equal their batch definitions, and a stopped and
restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from textlake.plans import stream_jobs as sj
from tests.oracle import assert_same, duckdb_frame


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


@pytest.mark.parametrize("name,job,sql", [
    ("stream_ingest_articles", sj.stream_ingest_articles, sj.STREAM_INGEST_ARTICLES_SQL),
    ("stream_label_counts_daily", sj.stream_label_counts_daily, sj.STREAM_LABEL_COUNTS_DAILY_SQL),
    ("stream_chunk_table", sj.stream_chunk_table, sj.STREAM_CHUNK_TABLE_SQL),
], ids=["ingest", "daily_counts", "chunks"])
def test_stream_equals_batch(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", [
    (sj.stream_ingest_articles, sj.STREAM_INGEST_ARTICLES_SQL),
    (sj.stream_label_counts_daily, sj.STREAM_LABEL_COUNTS_DAILY_SQL),
], ids=["ingest", "daily_counts"])
def test_restart_neither_loses_nor_repeats(spark, sf001, job, sql):
    out = os.path.join(_fresh("stream-"), "state")
    feeds = _fresh("feeds-")
    shutil.copy(os.path.join(sf001, "real_news.parquet"), feeds)
    shutil.copy(os.path.join(sf001, "fake_news.parquet"), feeds)
    job(spark, feeds, folder=out)
    # A file arriving after the restart repeats the whole wire feed: every row a late redelivery.
    shutil.copy(os.path.join(sf001, "real_news.parquet"),
                os.path.join(feeds, "real_news_late.parquet"))
    again = job(spark, feeds, folder=out)
    assert assert_same(again, sql, sf001) > 0
    assert assert_same(job(spark, feeds, folder=out), sql, sf001) == len(duckdb_frame(sql, sf001))


def test_stream_scores_every_chunk(spark, sf001):
    rows = sj.stream_score_articles(spark, sf001).collect()
    chunks = sj.stream_chunk_table(spark, sf001).count()
    assert len(rows) == chunks
    assert len({(r["doc_id"], r["chunk_id"]) for r in rows}) == chunks
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    acc = sum(1 for r in rows if (r["score"] > 0.5) == (r["label"] == 1)) / len(rows)
    ones = sum(r["label"] for r in rows) / len(rows)
    assert acc > max(ones, 1 - ones)


def test_many_small_files_are_one_batch(spark, sf001):
    feeds, out = _fresh("feeds-"), os.path.join(_fresh("stream-"), "state")
    for name in ("real_news", "fake_news"):
        for copy in range(3):
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(feeds, f"{name}{copy or ''}.parquet"))
    found = sj.stream_label_counts_daily(spark, feeds, folder=out)
    assert assert_same(found, sj.STREAM_LABEL_COUNTS_DAILY_SQL, sf001) > 0
    assert [n for n in os.listdir(os.path.join(out, "table")) if n.startswith("batch_id=")] == ["batch_id=0"]
