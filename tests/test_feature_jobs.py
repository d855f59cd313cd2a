"""Feature jobs against their reference SQL at scale 0.01, and brute-force checks of the jobs
whose arrays SQL states awkwardly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlake.functions.text import tokenize_whitespace, tokenize_words
from textlake.operators.ranking import first_rows
from textlake.plans import feature_jobs as fj
from textlake.plans.pipeline import chunk_table
from tests.oracle import assert_same

CASES = [
    ("train_vocabulary", fj.train_vocabulary, fj.TRAIN_VOCABULARY_SQL),
    ("holdout_oov_rate", fj.holdout_oov_rate, fj.HOLDOUT_OOV_RATE_SQL),
    ("top_words_by_label", fj.top_words_by_label, fj.TOP_WORDS_BY_LABEL_SQL),
    ("vector_coverage", fj.vector_coverage, fj.VECTOR_COVERAGE_SQL),
    ("embed_max_pool", fj.embed_max_pool, fj.EMBED_MAX_POOL_SQL),
    ("prepare_sequence_features", fj.prepare_sequence_features, fj.PREPARE_SEQUENCE_FEATURES_SQL),
    ("whole_document_sequences", fj.whole_document_sequences, fj.WHOLE_DOCUMENT_SEQUENCES_SQL),
    ("fit_tfidf_terms", fj.fit_tfidf_terms, fj.FIT_TFIDF_TERMS_SQL),
    ("tfidf_weights", fj.tfidf_weights, fj.TFIDF_WEIGHTS_SQL),
    ("embed_flatten", fj.embed_flatten, fj.EMBED_FLATTEN_SQL),
    ("featurize_corpus", fj.featurize_corpus, fj.FEATURIZE_CORPUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_tfidf_rows_have_unit_norm(spark, sf001):
    norms = fj.tfidf_weights(spark, sf001).groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1.0) < 1e-9 for r in norms)


def test_embed_flatten_brute_force(spark, sf0001):
    chunks = fj._word_chunks(spark, sf0001).collect()
    vectors = {r["word"]: r["vector"] for r in
               spark.read.parquet(f"{sf0001}/word_vectors.parquet").collect()}
    got = {(r["doc_id"], r["chunk_id"]): (r["label"], r["features"])
           for r in fj.embed_flatten(spark, sf0001).collect()}
    assert len(got) == len(chunks)
    for c in chunks:
        toks = ([None] * 50 + list(c["tokens"] or []))[-50:]
        flat = []
        for t in toks:
            v = vectors.get(t) if t is not None else None
            flat += [0.0 if x is None else x for x in v] if v is not None else [0.0] * 16
        label, features = got[(c["doc_id"], c["chunk_id"])]
        assert label == c["label"] and len(features) == 800
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(features, flat))


def test_featurize_corpus_brute_force(spark, sf0001):
    import regex

    from textlake.plans.pipeline import split_corpus

    word = regex.compile(r"[^\t\n\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+")
    term = regex.compile(r"[\p{L}\p{N}_]{2,}")
    docs = split_corpus(spark, sf0001).select("doc_id", "split", "label", "title", "text").collect()
    text = {d["doc_id"]: (None if d["title"] is None or d["text"] is None
                          else (d["title"] + d["text"]).lower()) for d in docs}
    train = sorted(d["doc_id"] for d in docs if d["split"] == "train")
    freq, first = {}, {}
    for d in train:
        for pos, t in enumerate(word.findall(text[d]) if text[d] is not None else []):
            freq[t] = freq.get(t, 0) + 1
            first.setdefault(t, (d, pos))
    ids = {t: i + 1 for i, t in enumerate(sorted(freq, key=lambda t: (-freq[t], first[t])))}
    enc = {d: [ids[t] for t in (word.findall(s) if s is not None else []) if t in ids]
           for d, s in text.items()}
    longest = max(len(v) for v in enc.values())
    total, dfreq = {}, {}
    for d in train:
        ts = term.findall(text[d]) if text[d] is not None else []
        for t in ts:
            total[t] = total.get(t, 0) + 1
        for t in set(ts):
            dfreq[t] = dfreq.get(t, 0) + 1
    kept = sorted(total, key=lambda t: (-total[t], t))[:10000]
    idf = {t: math.log((1 + len(train)) / (1 + dfreq[t])) + 1 for t in kept}
    got = {r["doc_id"]: r for r in fj.featurize_corpus(spark, sf0001).collect()}
    assert set(got) == set(text)
    for d, s in text.items():
        assert got[d]["ids"] == [0] * (longest - len(enc[d])) + enc[d]
        counts = {}
        for t in (term.findall(s) if s is not None else []):
            if t in idf:
                counts[t] = counts.get(t, 0) + 1
        raw = {t: c * idf[t] for t, c in counts.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        want = sorted((t, w / norm) for t, w in raw.items())
        have = [(x["term"], x["weight"]) for x in got[d]["tfidf"]]
        assert [t for t, _ in have] == [t for t, _ in want]
        assert all(math.isclose(a, b, abs_tol=1e-9) for (_, a), (_, b) in zip(have, want))


def test_approximate_top_words(spark, sf001):
    """Frequent words are found with nearly exact counts, also when the sketch cannot hold them all."""
    tokens = chunk_table(spark, sf001).where("split = 'train'").select(F.explode(tokenize_whitespace("text")).alias("t"))
    exact = {r["t"]: r["count"] for r in tokens.groupBy("t").count().collect()}
    hundredth = sorted(exact.values(), reverse=True)[99]
    for tracked in (fj.TRACKED_WORDS, 4_000):
        assert tracked < len(exact) or tracked == fj.TRACKED_WORDS
        got = {r["token"]: r["est_count"] for r in fj.approx_top_words(spark, sf001, tracked=tracked).collect()}
        assert len(got) <= 100 and all(abs(n - exact[t]) <= 0.01 * exact[t] for t, n in got.items())
        assert {t for t, n in exact.items() if n >= 1.05 * hundredth} <= got.keys()
        assert all(exact[t] >= 0.95 * hundredth for t in got)


def test_first_rows_equal_a_plain_limit(spark):
    rows = spark.range(5000).select("id", F.pmod(F.xxhash64("id"), F.lit(40)).alias("n"))
    order = [F.col("n").desc(), F.col("id").asc()]
    for n in (0, 1, 130, 6000):
        got = first_rows(rows, order, n, "id", parts=7)
        assert sorted(got.collect()) == sorted(rows.orderBy(*order).limit(n).collect())
