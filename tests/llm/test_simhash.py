"""Near duplicates against all pairs of fingerprints."""

import numpy as np
from pyspark.sql import functions as F

from textlake.llm import simhash
from textlake.llm.common import connected_components


def _brute(values):
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= simhash.MAX_BITS
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None, :], len(values)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_components_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    values = []
    for base in rng.integers(0, 2**63, 20, dtype=np.uint64):
        for _ in range(40):
            value = int(base)
            for bit in rng.integers(0, 64, rng.integers(0, 5)):
                value ^= 1 << int(bit)
            values.append(value)
    values = np.unique(np.array(values, np.uint64))
    want = _brute(values)
    signed = values.view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for part_rows in (20_000, 30):  # the second deals out every large key in pairs of parts
        links = simhash.near_links(prints, part_rows=part_rows)
        found = {r.node: r.component for r in connected_components(links).collect()}
        got = [found.get(v, v) for v in signed]
        assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (None, text), (9, None), (8, " \n"), (7, "word")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((str(r.doc_id), r.component_id) for r in found.collect())
    assert got == [("3", 3), ("3", 3), ("5", 3), ("7", 7), ("8", 8), ("9", 8), ("None", 3)]
    assert simhash.fingerprint(None) == 0
    assert simhash.near_duplicates(found.select("doc_id", F.lit("").alias("text")).where(F.lit(False))).count() == 0
