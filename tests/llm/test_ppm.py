"""Partial matching against a plain trie, and against byte frequencies on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from textlake.llm import ppm


def _counts(texts, least):
    runs, levels = Counter(ppm.grams(texts).tolist()), []
    for length in range(ppm.ORDER + 1):
        level = Counter()
        for run, n in runs.items():
            level[run & (1 << 8 * (length + 1)) - 1] += n
        kept = {run: n for run, n in level.items() if n >= least}
        levels.append((np.array(list(kept), np.uint64), np.array(list(kept.values()))))
    return levels


def _share(levels, before, byte):
    excluded, share = set(), 1.0
    for length in range(ppm.ORDER, -1, -1):
        context = int.from_bytes(before[len(before) - length:], "big")
        seen = {b: n for b, n in levels[length][context].items() if b not in excluded}
        if byte in seen:
            return share * (seen[byte] - 0.5) / sum(seen.values())
        if seen:
            share *= len(seen) / 2 / sum(seen.values())
            excluded |= set(seen)
    return share / (256 - len(excluded))


def test_shares_match_a_plain_trie_and_add_up():
    random.seed(1)
    texts = [b" ".join(bytes(random.choices(b"abc", k=random.randint(1, 4))) for _ in range(8)) + b"\n" for _ in range(60)]
    for least in (1, 3):
        counts = _counts(texts, least)
        levels = [defaultdict(dict) for _ in counts]
        for level, (runs, n) in zip(levels, counts):
            for run, k in zip(runs.tolist(), n.tolist()):
                level[run >> 8][run & 255] = k
        model = ppm.PartialMatchModel(counts)
        for _ in range(30):
            before = bytes(random.choices(b"abc \nz", k=5))
            codes = np.array([int.from_bytes(before + bytes([b]), "big") for b in range(256)], np.uint64)
            got = 10.0 ** model.log_shares(codes).astype(float)
            assert np.allclose(got, [_share(levels, before, b) for b in range(256)], rtol=1e-4)
            assert abs(got.sum() - 1) < 1e-3


def test_held_out_texts_and_odd_rows(spark):
    random.seed(2)
    parts = ["ba", "ko", "ri", "tu", "me", "sol"]
    rows = [(i, " ".join("".join(random.choices(parts, k=4)) for _ in range(60))) for i in range(300)]
    rows += [(None, None), (1000, ""), (0, rows[0][1])]
    found = ppm.compared_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == len(rows) and 30 < len(held) < 90
    texts = dict(rows)
    score = bytes_apart = 0.0
    for r in held:
        text = texts[r.doc_id] + "\n"
        score += r.score
        bytes_apart += sum(n * math.log10(n / len(text)) for n in Counter(text).values())
    assert score > 0.65 * bytes_apart  # contexts say far more than the bytes' own frequencies
    assert {r.n_tokens for r in found if r.doc_id in (None, 1000)} == {1}
    empty = ppm.compared_scores(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0


def test_scores_use_every_context_however_few_are_broadcast(spark, monkeypatch):
    random.seed(5)
    monkeypatch.setattr(ppm, "PART_NODES", 400)
    rows = [(i, " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(20))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ppm.compared_scores(docs, head_runs=50).collect()
    held = {r.doc_id for r in found if r.held_out}
    model = ppm.PartialMatchModel(_counts([t.encode() + b"\n" for i, t in rows if i not in held], 1))
    texts = dict(rows)
    for r in found:
        whole = model.log_shares(ppm.grams([texts[r.doc_id].encode() + b"\n"])).sum(dtype=float)
        assert math.isclose(r.score, whole, rel_tol=1e-4)
