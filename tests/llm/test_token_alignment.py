"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from textlake.llm import token_alignment as ta

# Made up for the test: control strings of tokenizers, broken spacing, several scripts, long runs.
TEXTS = ["a short text", None, "", "Übergrößenträger, naïve 東京 🙂 déjà-vu", "<|endoftext|> and </s> <s>", "two  spaces\n\nand lines ",
         " ", "tab\tand   space", "a short text", "x" * 3000, "words and more words " * 300, "▁under"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, ta.PIECE_FILE), "rb") as file:
        return ta.byte_level_tokens(os.path.join(folder, ta.BYTE_FILE)), file.read()


def _walk(tokenizers, a, b):
    """Groups of ids that cover the same bytes."""
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [a[i]], []
        size = len(tokenizers.a_bytes[a[i]])
        i += 1
        while size:
            if size > 0:
                size -= len(tokenizers.b_bytes[b[j]])
                right.append(b[j])
                j += 1
            else:
                size += len(tokenizers.a_bytes[a[i]])
                left.append(a[i])
                i += 1
        groups.append((left, right))
    return groups


def test_pieces_find_every_shared_end():
    rng = np.random.default_rng(1)
    for _ in range(400):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 50))) for _ in range(2))
        of_a, of_b = ta.shared_ends(a, b, piece=int(rng.integers(1, 9)))
        assert a[of_a].tolist() == b[of_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_documents_match_a_walk(spark, files):
    byte_tokens, piece_model = files
    tokenizers = ta.Tokenizers(byte_tokens, piece_model)
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ta.BYTE_FILE))
    own.encode_special_tokens = True
    walks = []
    for text in TEXTS:
        a, b = own.encode(" " + (text or ""), add_special_tokens=False).ids, tokenizers.b.encode(text or "")
        same = text and b"".join(tokenizers.b_bytes[i] for i in b) == (" " + text).encode()
        walks.append(_walk(tokenizers, a, b) if same else [])
    assert sum(map(bool, walks)) >= 7 and not walks[-1]
    counts = Counter((left[-1], right[-1]) for walk in walks for left, right in walk)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for i, walk in enumerate(walks):
        links = [(left[-1], right[-1]) for left, right in walk]
        groups = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in walk)
        want.append((i % 9, sum(len(x) for x, _ in walk), sum(len(x) for _, x in walk), len(walk), len(walk),
                     sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(groups.encode()).hexdigest() if walk else ""))
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    for shared_pairs in (ta.SHARED_PAIRS, 40, 1):
        got = ta.aligned_documents(docs, *files, shared_pairs=shared_pairs).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert ta.aligned_documents(docs.where("false"), *files).count() == 0


def test_other_columns_pass_through(spark, files):
    docs = spark.createDataFrame([(None, "some text", 1, "kept")], "doc_id long, text string, alignment int, links string")
    row = ta.align_texts(docs, *files).first()
    assert (row.doc_id, row.links, row.alignment.n_a, row.alignment.n_b) == (None, "kept", 2, 2)
    assert len(row.alignment.links) == 2
