"""Benchmark passages against a search for every window at every place."""

import random

from pyspark.sql import functions as F

from textlake.llm import decontaminate as d


def _brute(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return hit, names


def test_automaton_matches_every_window():
    random.seed(3)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][:random.choice((2, 3))]
        window = random.choice((2, 3, 4))
        items = [(str(k), random.choices(letters, k=random.randint(0, 7))) for k in range(random.randint(0, 5))]
        words = random.choices([*letters, b"z"], k=random.randint(0, 20))
        spans, names = d.ItemAutomaton(items, window).search(words)
        assert ({i for s, e in spans for i in range(s, e)}, names) == _brute(words, items, window)


def test_passages_are_cut_out(spark):
    passage = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda"
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"{clean} {passage.upper()}. {clean}", "m"), (2, clean, None), (3, None, "x"), (4, passage, ""), (2, clean, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, match string")
    items = spark.createDataFrame([(7, passage), (8, None), (None, "w1 w2"), (9, "zeta eta")], "item_id long, text string")
    for block_words in (500_000, 3):
        found = d.remove_benchmark_text(docs, items.where("item_id is not null"), block_words=block_words)
        got = {r.doc_id: (r.text, r.match.item_ids) for r in found.collect()}
        assert got == {1: (f"{clean} . {clean}", ["7", "9"]), 2: (clean, []), 3: (None, []), 4: ("", ["7", "9"])}
    marked = d.remove_benchmark_text(docs, items).where("doc_id = 2").first()
    assert marked.match.item_ids == [] and len(marked.match.spans) == 1
    assert d.remove_benchmark_text(docs.where(F.lit(False)), items).count() == 0
