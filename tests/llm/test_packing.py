"""Packed rows: the best-fit rule against plain search, and texts put together again."""

import random

import numpy as np

from textlake.llm import packing
from textlake.llm.byte_bpe import Encoder, default_ranks


def test_best_fit_decreasing():
    random.seed(5)
    for _ in range(200):
        sizes = [random.randint(1, 50) for _ in range(random.randint(0, 60))]
        space = []
        for size in sorted(sizes, reverse=True):
            fit = min((s for s in space if s >= size), default=None)
            if fit is not None:
                space.remove(fit)
            space.append((50 if fit is None else fit) - size)
        rows = packing.best_fit(sizes, 50)
        assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(space)
        assert sorted(i for row in rows for i in row) == list(range(len(sizes)))


def test_texts_are_whole(spark):
    texts = {1: "a short text", 2: None, 3: "many words " * 40, 4: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ranks, parts = default_ranks(), {}
    for r in packing.pack_texts(docs, ranks, end_id=50256, row_tokens=16).collect():
        ids = np.frombuffer(r.token_ids, "<i4")
        assert len(ids) == 16 and r.position_resets == r.cumulative_lengths[:-1]
        for doc, offset, i, j in zip(r.doc_ids, r.doc_offsets, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts.setdefault(doc, {})[offset] = ids[i:j].tolist()
    encoder = Encoder(ranks)
    for doc, text in texts.items():
        assert sum((ids for _, ids in sorted(parts[doc].items())), []) == [*encoder.encode(text or "").tolist(), 50256]
    assert packing.pack_texts(docs.where("false"), ranks, 50256).count() == 0
