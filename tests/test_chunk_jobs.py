"""Chunk jobs against their reference SQL at scale 0.01."""

from __future__ import annotations

import pytest

from textlake.plans import chunk_jobs as cj
from tests.oracle import assert_same

CASES = [
    ("clean_chunks", cj.clean_chunks, cj.CLEAN_CHUNKS_SQL),
    ("holdout_chunk_summary", cj.holdout_chunk_summary, cj.HOLDOUT_CHUNK_SUMMARY_SQL),
    ("vocabulary_size", cj.vocabulary_size, cj.VOCABULARY_SIZE_SQL),
    ("max_token_length", cj.max_token_length, cj.MAX_TOKEN_LENGTH_SQL),
    ("majority_baseline", cj.majority_baseline, cj.MAJORITY_BASELINE_SQL),
    ("truncated_chunks", cj.truncated_chunks, cj.TRUNCATED_CHUNKS_SQL),
    ("cross_split_duplicates", cj.cross_split_duplicates, cj.CROSS_SPLIT_DUPLICATES_SQL),
    ("article_length_by_label_and_split", cj.article_length_by_label_and_split,
     cj.ARTICLE_LENGTH_BY_LABEL_AND_SPLIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_approx_vocabulary_size_within_five_percent(spark, sf001):
    exact = cj.vocabulary_size(spark, sf001).first()["n_words"]
    approx = cj.approx_vocabulary_size(spark, sf001).first()["n_words_approx"]
    assert abs(approx - exact) <= 0.05 * exact
