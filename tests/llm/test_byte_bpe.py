"""Byte-level BPE against an independent implementation, and the decoded round trip."""

import random

import tiktoken
from pyspark.sql import functions as F

from textlake.llm import byte_bpe as bpe


def test_ids_match_on_odd_and_long_texts():
    ranks = bpe.default_ranks()
    encoder = bpe.Encoder(ranks)
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    for signs in ("ab \n", "a \t\x1c\x85 \xa0é1²", "\0\x1f ab\r\n,.'s", "th e ińकि \U0001f600"):
        for _ in range(500):
            text = "".join(random.choices(signs, k=random.randint(0, 14)))
            assert encoder.encode(text).tolist() == other.encode_ordinary(text)
    for text in ("a" * 3000, "the<|endoftext|>end", " " * 500 + "x"):
        assert encoder.encode(text).tolist() == other.encode_ordinary(text)
    long = "".join(random.choices("abcde", k=200_000))
    ids = encoder.encode(long).tolist()
    names = {rank: token for token, rank in ranks.items()}
    assert b"".join(names[i] for i in ids).decode() == long


def test_round_trip_of_a_table(spark):
    rows = [(1, "The cat  sat.\n", "x"), (1, "The cat  sat.\n", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    ranks = bpe.default_ranks()
    found = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == ["", "", "The cat  sat.\n", "The cat  sat.\n"]
    assert bpe.encoded_documents(docs.where(F.lit(False)), ranks).count() == 0
