"""Importance resampling against a plain count and sort."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from textlake.llm.resampling import importance_ranks, radix_ranks, resample


def _brute(rows, target, max_words, min_words, percent, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    own, wanted = Counter(), Counter()
    for _, text in rows:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n_own, n_wanted = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    scored = []
    for i, text in rows:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_own / ((own[b] + 1) * n_wanted))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((n_words >= min_words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((s for s in scored if s[0]), key=lambda s: (-s[4], s[1] is None, s[1] or 0))
    ranked = [(*s[1:], r if r <= percent * len(order) // 100 else None) for r, s in enumerate(order, 1)]
    return ranked + [(*s[1:], None) for s in scored if not s[0]]


def test_ranks_match_a_plain_sort(spark):
    random.seed(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "délta", "ö2", "x", "7", "東京"]
    rows = [(random.choice([i, -i, i << 40]), ", ".join(random.choices(vocabulary, k=random.randint(0, 12)))) for i in range(300)]
    rows += [(5, None), (6, ""), (None, "beta x 7 beta"), (None, "x x x"), *[(9, "beta x 7 beta")] * 40]
    target = ["beta x beta", None, "7 beta"]
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "doc_id long, text string, rank int, _k1 string").repartition(7)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for options in ({"max_words": 2, "min_words": 4, "percent": 50}, {"max_words": 1, "min_words": 3, "percent": 10}):
        got = importance_ranks(docs, items, digit_bits=3, block_rows=20, **options).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, _brute(rows, target, **options)))
    drawn = resample(docs, items, **options)
    ids = {r.doc_id for r in got if r.rank}
    assert drawn.columns == docs.columns
    assert sorted(map(str, drawn.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in ids)
    assert importance_ranks(docs.where("false"), items).count() == resample(docs.where("false"), items).count() == 0


def test_radix_ranks_are_stable_and_dense(spark):
    rows = spark.range(1000, numPartitions=6).withColumn("a", F.pmod(F.xxhash64("id"), F.lit(5)) - 2)
    got = radix_ranks(rows, [F.col("a"), -F.col("id")], digit_bits=4, block_rows=64).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(r.a, r.id) for r in got] == sorted(((r.a, r.id) for r in got), key=lambda x: (x[0], -x[1]))
    same = radix_ranks(rows, [F.lit(3)]).collect()
    assert sorted(r["rank"] for r in same) == list(range(1, 1001))
