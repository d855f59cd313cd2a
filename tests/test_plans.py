"""Plan checks: the text and feature jobs run as JVM expressions (no Python evaluation node) and
never rank or window all rows in one partition. (Global aggregates still end in one partition,
but only with one partial result per task.)"""

from __future__ import annotations

import pytest

from textlake.plans import chunk_jobs, corpus_jobs, feature_jobs
from textlake.plans.pipeline import chunk_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> list[str]:
    """Window nodes fed by a single-partition exchange: every row ranked in one task."""
    lines = [line.strip() for line in plan.splitlines()]
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = [x for x in lines[i + 1:i + 4] if "Exchange" in x]
            if below and "SinglePartition" in below[0]:
                found.append(line)
    return found


@pytest.mark.parametrize("name,build", [
    ("chunk_table", lambda s, d: chunk_table(s, d)),
    ("tokenize_words", corpus_jobs.tokenize_words),
    ("strip_html", corpus_jobs.strip_html),
    ("remove_stop_words", corpus_jobs.remove_stop_words),
    ("vocabulary_size", chunk_jobs.vocabulary_size),
    ("top_words_by_label", feature_jobs.top_words_by_label),
    ("tfidf_weights", feature_jobs.tfidf_weights),
    ("embed_max_pool", feature_jobs.embed_max_pool),
])
def test_text_jobs_stay_on_the_jvm(spark, sf0001, name, build):
    plan = _plan(build(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not _global_windows(plan), plan


@pytest.mark.parametrize("build", [chunk_jobs.vocabulary_size, chunk_jobs.article_length_by_label_and_split])
def test_text_jobs_read_only_the_key_and_the_text(spark, sf0001, build):
    schemas = {line.split("ReadSchema: ")[1] for line in _plan(build(spark, sf0001)).splitlines() if "ReadSchema" in line}
    assert schemas == {"struct<article_id:bigint,text:string>"}
