"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

A piece of text is merged with a rank queue. Each merge rank has a bucket of positions in a linked
list of the piece's parts, and two levels of bitmaps mark which buckets hold anything, so the next
rank is found with two find-first-set steps, however long the piece is. Positions whose
pair has changed since are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from textlake.llm.common import read_table
from textlake.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Each match is encoded separately: English endings, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words that one worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a local rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The ranks of ``RANKS_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


class RankQueue:
    """Positions by merge rank, for one piece at a time; empty between pieces.

    ``top`` marks the groups of 512 ranks that hold any position, ``groups`` the ranks within
    each, and ``buckets`` the positions of each rank as a heap, so that the leftmost comes first.
    """

    def __init__(self, ranks: int):
        if ranks > 512 * 512:
            raise ValueError("at most 262,144 ranks")
        self.top, self.groups = 0, [0] * 512
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.groups[rank >> 9] |= _BIT[rank & 511]
            self.top |= _BIT[rank >> 9]
        else:
            heappush(bucket, position)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank that holds positions, and its bucket."""
        group = (self.top & -self.top).bit_length() - 1
        held = self.groups[group]
        rank = group << 9 | (held & -held).bit_length() - 1
        return rank, self.buckets[rank]

    def close(self, rank: int) -> None:
        """Forget the emptied bucket of ``rank``."""
        del self.buckets[rank]
        group = rank >> 9
        self.groups[group] ^= _BIT[rank & 511]
        if not self.groups[group]:
            self.top ^= _BIT[group]


_BIT = [1 << i for i in range(512)]


def merge_piece(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """Token ids of one piece: always merge the pair of lowest rank, leftmost first."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after, before, pair = list(range(1, n + 2)), list(range(-1, n)), [-1] * (n + 1)
    rank_of, push = ranks.get, queue.push
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            pair[i] = rank
            push(rank, i)
    while queue.top:
        rank, bucket = queue.take()
        i = heappop(bucket) if len(bucket) > 1 else bucket.pop()
        if not bucket:
            queue.close(rank)
        if pair[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        pair[gone] = pair[i] = -1
        before[end] = i
        if end < n:
            longer = rank_of(piece[i:after[end]])
            if longer is not None:
                pair[i] = longer
                push(longer, i)
        left = before[i]
        if left >= 0:
            longer = rank_of(piece[left:end])
            if longer is None:
                pair[left] = -1
            else:
                pair[left] = longer
                push(longer, left)
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:after[i]]])
        i = after[i]
    return out


class Encoder(dict):
    """Ids, as packed 32-bit integers, of the words seen so far, each with the space before it.

    A space before a letter, a digit or an ASCII sign always starts a match of the split pattern,
    so a text can be cut there and each part looked up; other texts are matched as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.queue = ranks, RankQueue(max(ranks.values(), default=0) + 1)
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        if not (word[:1].isalnum() or "!" <= word[:1] <= "~"):
            raise ValueError("not the start of a match")
        ids = self.matched(" " + word)
        if len(word) < 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def matched(self, text: str) -> bytes:
        """The ids of ``text``, each match of the split pattern merged by itself."""
        ids = array("i")
        for piece in self.pieces(text):
            ids.extend(merge_piece(piece.encode(), self.ranks, self.queue))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        try:
            ids = b"".join([self.matched(first), *map(self.__getitem__, rest)])
        except ValueError:
            ids = self.matched(text)
        return np.frombuffer(ids, np.int32)


_ENCODERS: dict[str, Encoder] = {}


def _encoder(key: str, ranks) -> Encoder:
    """The worker's encoder for the broadcast ``ranks``, kept between tasks by ``key``."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks.value)
    return _ENCODERS[key]


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """``batch`` with the last column replaced."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column],
                                      [*batch.schema.names[:-1], name])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col`` (array of int) in place of ``text_col``, as the last column.

    Whole texts are encoded, strings of special tokens as ordinary text. Null and empty texts
    give an empty array. Other columns, repeated rows and null ids pass through; a column named
    like ``ids_col`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*rest, F.coalesce(F.col(text_col), F.lit("")).alias(ids_col))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(t) for t in part.column(part.num_columns - 1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield _replaced(part, ids_col, pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(found))))

    kinds = rows.drop(ids_col).schema.add(ids_col, ArrayType(IntegerType()))
    return rows.mapInArrow(encode, kinds)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with ``bytes_col`` (binary): the bytes of the ids in order, added last.

    Null and empty arrays give no bytes; an id outside the vocabulary is an error.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    rest = [c for c in docs.columns if c != bytes_col]
    rows = docs.select(*rest, F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias(bytes_col))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column(part.num_columns - 1)
                yield _replaced(part, bytes_col, pa.array(
                    [b"".join(map(token, x.values.to_numpy().tolist())) for x in ids], pa.binary()))

    return rows.mapInArrow(decode, rows.drop(bytes_col).schema.add(bytes_col, BinaryType()))


def encoded_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, its number of tokens, digests of its ids and of the decoded
    bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return encoded_documents(read_table(spark, data_dir, "documents"), default_ranks())
