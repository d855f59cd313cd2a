"""Corpus and feed jobs against their reference SQL at scale 0.01, plus checks of the jobs whose
result is only bounded (sketches) or defined by a rule SQL cannot state simply."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlake.functions.text import clean_text, tokenize_whitespace
from textlake.plans import corpus_jobs as cj
from textlake.plans.pipeline import corpus, split_corpus
from tests.oracle import assert_same

CASES = [
    ("ingest_articles", cj.ingest_articles, cj.INGEST_ARTICLES_SQL),
    ("preview_articles", cj.preview_articles, cj.PREVIEW_ARTICLES_SQL),
    ("prediction_slot", cj.prediction_slot, cj.PREDICTION_SLOT_SQL),
    ("label_balance", cj.label_balance, cj.LABEL_BALANCE_SQL),
    ("profile_columns", cj.profile_columns, cj.PROFILE_COLUMNS_SQL),
    ("subject_counts", cj.subject_counts, cj.SUBJECT_COUNTS_SQL),
    ("subject_label_counts", cj.subject_label_counts, cj.SUBJECT_LABEL_COUNTS_SQL),
    ("subject_only_baseline", cj.subject_only_baseline, cj.SUBJECT_ONLY_BASELINE_SQL),
    ("three_way_split", cj.three_way_split, cj.THREE_WAY_SPLIT_SQL),
    ("publisher_counts", cj.publisher_counts, cj.PUBLISHER_COUNTS_SQL),
    ("redelivery_report", cj.redelivery_report, cj.REDELIVERY_REPORT_SQL),
    ("blank_text_quarantine", cj.blank_text_quarantine, cj.BLANK_TEXT_QUARANTINE_SQL),
    ("exact_copy_articles", cj.exact_copy_articles, cj.EXACT_COPY_ARTICLES_SQL),
    ("tokenize_words", cj.tokenize_words, cj.TOKENIZE_WORDS_SQL),
    ("remove_stop_words", cj.remove_stop_words, cj.REMOVE_STOP_WORDS_SQL),
    ("strip_html", cj.strip_html, cj.STRIP_HTML_SQL),
    ("clean_articles", cj.clean_articles, cj.CLEAN_ARTICLES_SQL),
    ("tail_split", cj.tail_split, cj.TAIL_SPLIT_SQL),
    ("merge_new_articles", cj.merge_new_articles, cj.MERGE_NEW_ARTICLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def _stratified_keep(counts: dict, frac_out: float) -> dict:
    total = sum(counts.values())
    n_out = math.ceil(round(frac_out * total, 9))
    keep = total - n_out
    exact = {c: counts[c] * keep / total for c in counts}
    quotas = {c: math.floor(exact[c]) for c in counts}
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[: keep - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def test_three_way_split_sizes_and_order(spark, sf001):
    """Brute force: rank each label's keys by md5 in Python and apply both draws."""
    import hashlib

    got = {r["doc_id"]: (r["label"], r["split"]) for r in cj.three_way_split(spark, sf001).collect()}
    by_label: dict = {}
    for doc_id, (label, _) in got.items():
        by_label.setdefault(label, []).append(doc_id)
    rank = {d: (hashlib.md5(f"42:{d}".encode()).hexdigest(), d) for d in got}
    kept = {lab: sorted(ids, key=rank.get)[: q] for lab, ids, q in (
        (lab, ids, _stratified_keep({k: len(v) for k, v in by_label.items()}, 0.2)[lab])
        for lab, ids in by_label.items())}
    train_q = _stratified_keep({k: len(v) for k, v in kept.items()}, 0.3)
    want = {}
    for lab, ids in by_label.items():
        kept_ids = kept[lab]
        train = set(sorted(kept_ids, key=rank.get)[: train_q[lab]])
        for d in ids:
            want[d] = (lab, "test" if d not in set(kept_ids) else
                       "train" if d in train else "validation")
    assert got == want


def test_approx_token_quantiles_rank_bound(spark, sf001):
    docs = corpus(spark, sf001).select(
        "label", F.coalesce(F.size(tokenize_whitespace(clean_text(F.col("text")))), F.lit(0))
        .alias("n"))
    counts: dict = {}
    for r in docs.collect():
        counts.setdefault(r["label"], []).append(r["n"])
    got = {r["label"]: r for r in cj.approx_token_quantiles(spark, sf001).collect()}
    assert set(got) == set(counts)
    for label, values in counts.items():
        values.sort()
        m = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[label][col]
            exact_rank = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (label, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * m + 1e-9


def test_length_quantiles_by_split_hold_their_rank(spark, sf001):
    n = F.size(tokenize_whitespace(clean_text(F.coalesce("text", F.lit("")))))
    lengths: dict[tuple, list[int]] = {}
    for split, label, size in split_corpus(spark, sf001).select("split", "label", n).collect():
        lengths.setdefault((split, label), []).append(size)
    found = cj.article_length_quantiles_by_split(spark, sf001).collect()
    assert {(r.split, r.label) for r in found} == set(lengths) and len(found) == len(lengths)
    for row in found:
        ordered = sorted(lengths[row.split, row.label])
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, size in enumerate(ordered, 1) if size == value]
            assert min(abs(i - math.ceil(q * len(ordered))) for i in ranks) <= max(1, 0.001 * len(ordered))
