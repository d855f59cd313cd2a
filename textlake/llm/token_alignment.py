"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut a text into bytes, so a text is aligned by merging two sorted lists of token
ends. Binary searches along diagonals cut that merge into pieces of equal work, whatever the texts'
lengths; each piece finds the ends that both lists share, and ends that fall on a border between
pieces are stitched together. Shared ends divide the tokens into groups and link the tokens that
end there; how often two ids are linked in the whole corpus tells which of them belong together.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.llm.byte_bpe import SPLIT_PATTERN
from textlake.llm.common import read_table, written
from textlake.session import ship_package

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Tokens of both kinds that one piece of a merge takes.
PIECE_TOKENS = 4096
#: Linked id pairs whose counts are sent to all tasks; rarer ones are looked up by a join.
SHARED_PAIRS = 2_000_000
#: Characters of texts that a task aligns at once; a longer text is aligned by itself.
BLOCK_CHARS = 100_000


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level vocabulary file, in which every byte stands as one letter."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["id"] for t in model.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}


class Tokenizers:
    """The byte-level tokenizer A and the piece tokenizer B, with the bytes of their tokens.

    A gets a space before the text, which B adds by itself. Byte-level ids follow the merge order.
    """

    def __init__(self, byte_tokens: dict[bytes, int], piece_model: bytes):
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.a_bytes = [b""] * (max(byte_tokens.values()) + 1)
        for token, i in byte_tokens.items():
            self.a_bytes[i] = token
        self.a_size, self.b_size = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by a comma or by the sign that closes its side of a group.
        self.names = [f"{i}{end}" for n, close in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                      for end in ("," + close) for i in range(n)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B of each text; none if the text is empty or one side changes it."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1) if texts else []
        for i, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != whole or b"".join(map(self.b_bytes.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b


def merge_pieces(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> Iterator[tuple[slice, slice]]:
    """Cut the merge of two increasing lists into pieces of ``piece`` elements, found separately.

    On the diagonal ``i + j = d``, a binary search finds how many of the ``d`` smallest elements
    come from ``a``; of equal elements, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = np.zeros(len(low), bool)
        taken[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    other = diagonal - low
    for i in range(len(diagonal) - 1):
        yield slice(low[i], low[i + 1]), slice(other[i], other[i + 1])


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b``, both increasing, of the values that both hold."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for of_a, of_b in merge_pieces(a, b, piece):
        ends = b[of_b]
        if of_a.start and of_b.start < of_b.stop and a[of_a.start - 1] == ends[0]:  # a border cut this pair in two
            found_a.append(np.array([of_a.start - 1]))
            found_b.append(np.array([of_b.start]))
        place = np.searchsorted(ends, a[of_a])
        same = np.flatnonzero(place < len(ends))
        same = same[ends[place[same]] == a[of_a][same]]
        found_a.append(same + of_a.start)
        found_b.append(place[same] + of_b.start)
    return np.concatenate(found_a), np.concatenate(found_b)


class Aligned:
    """The aligned tokens of several texts, laid end to end."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str], piece: int = PIECE_TOKENS):
        a, b = tokenizers.encode(texts)
        self.tokenizers = tokenizers
        self.a_ends, self.b_ends = (np.cumsum([0, *map(len, x)]) for x in (a, b))
        self.a, self.b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        # Both sides of a text have equally many bytes, so texts start at the same place on both.
        self.last_a, self.last_b = shared_ends(np.cumsum(tokenizers.a_size[self.a]), np.cumsum(tokenizers.b_size[self.b]), piece)
        self.links = np.searchsorted(self.last_a, self.a_ends)  # of each text, where its links start

    def pairs(self) -> np.ndarray:
        """Each link's two ids in one number."""
        return self.a[self.last_a] * len(self.tokenizers.b_bytes) + self.b[self.last_b]

    def groups(self) -> list[str]:
        """Each text's groups as ids of both sides: ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = len(self.tokenizers.a_bytes), len(self.tokenizers.b_bytes)
        close_a, close_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        close_a[self.last_a], close_b[self.last_b] = 1, 1
        group_a, group_b = np.cumsum(close_a) - close_a, np.cumsum(close_b) - close_b
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.append(0, self.last_b + 1)[group_a]] = self.a + close_a * n_a
        order[np.arange(len(self.b)) + (self.last_a + 1)[group_b]] = 2 * n_a + self.b + close_b * n_b
        names, ends = list(map(self.tokenizers.names.__getitem__, order.tolist())), (self.a_ends + self.b_ends).tolist()
        return ["".join(names[i:j])[:-1] for i, j in zip(ends, ends[1:])]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows and their texts, the last column, in blocks of about ``BLOCK_CHARS`` characters."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for i, value in enumerate(batch.column(batch.num_columns - 1)):
            text = value.as_py() or ""
            if texts and size + len(text) > BLOCK_CHARS:
                yield batch.slice(start, i - start), texts
                start, texts, size = i, [], 0
            texts.append(text)
            size += len(text)
        if texts:
            yield batch.slice(start), texts


_TOKENIZERS: dict[str, Tokenizers] = {}


def _tokenizers(key: str, shared) -> Tokenizers:
    """The worker's tokenizers for the broadcast vocabularies, kept between tasks by ``key``."""
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = Tokenizers(*shared.value)
    return _TOKENIZERS[key]


def align_texts(docs: DataFrame, byte_tokens: dict[bytes, int], piece_model: bytes,
                text_col: str = "text") -> DataFrame:
    """``docs`` with ``alignment`` in place of ``text_col``, as the last column.

    ``alignment.n_a`` and ``n_b``: the numbers of tokens. ``groups``: the smallest runs of tokens
    that cover the same bytes, as text ``a1,a2|b1;a3|b2,b3``. ``links``: for each group, the ids
    that end it, as ``a * size of B's vocabulary + b``. Null and empty texts, and texts that a
    tokenizer changes, have no tokens: zeros, an empty text and an empty list. Other columns,
    repeated rows and null ids pass through; a column named ``alignment`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast((byte_tokens, piece_model)), uuid.uuid4().hex
    rest = [c for c in docs.columns if c not in (text_col, "alignment")]
    kind = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(key, shared)
        for rows, texts in _blocks(batches):
            found = Aligned(tokenizers, texts)
            out = pa.StructArray.from_arrays(
                [pa.array(np.diff(found.a_ends)), pa.array(np.diff(found.b_ends)), pa.array(found.groups(), pa.string()),
                 pa.ListArray.from_arrays(pa.array(found.links, pa.int32()), pa.array(found.pairs()))], fields=list(kind))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], out], [*rest, "alignment"])

    schema = docs.select(*rest, F.lit(None).cast(
        "struct<n_a: bigint, n_b: bigint, groups: string, links: array<bigint>>").alias("alignment")).schema
    return docs.select(*rest, F.col(text_col).alias("alignment")).mapInArrow(align, schema)


def pair_counts(links: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best`` of every linked id pair in the ``links`` lists: how many links hold it,
    and whether no other pair of its B id has more."""
    counts = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % b_size))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def count_links(aligned: DataFrame, b_size: int, links_col: str = "links",
                shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """``aligned``, a written table, with ``links_col`` replaced by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the corpus-wide counts of a row's links; ``n_best`` is the number of links
    that are the most frequent of their B id. The counts of the ``shared_pairs`` most frequent pairs
    are sent to all tasks; links of others are looked up by a join.
    """
    spark = aligned.sparkSession
    counts = written(pair_counts(aligned.select(F.col(links_col).alias("links")), b_size), "linked_pairs")
    n_pairs = counts.count()
    head = counts.orderBy(F.desc("count"), "pair").limit(shared_pairs) if n_pairs > shared_pairs else counts
    table = head.toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "count", "best")))
    rest = [c for c in aligned.columns if c != links_col]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = known.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            pair = links.flatten().to_numpy()
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            hit = pairs[place] == pair if len(pair) else np.zeros(0, bool)
            sums = [np.append(0, np.cumsum(np.where(hit, x[place], 0) if len(pair) else []))[ends] for x in (best, count)]
            left = np.append(0, np.cumsum(~hit))[ends]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(np.diff(s).astype(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(pair[~hit]))],
                [*rest, "n_best", "count_sum", "_left"])

    zero = F.lit(0).cast("long")
    schema = aligned.select(*rest, zero.alias("n_best"), zero.alias("count_sum"), F.col(links_col).alias("_left")).schema
    found = aligned.select(*rest, links_col).mapInArrow(add_up, schema)
    if n_pairs <= shared_pairs:
        return found.drop("_left")
    found = written(found.withColumn("_row", F.monotonically_increasing_id()), "linked_rows")
    looked_up = (found.select("_row", F.explode("_left").alias("pair")).join(counts, "pair").groupBy("_row")
                 .agg(F.sum(F.col("best").cast("long")).alias("_best"), F.sum("count").alias("_count")))
    return (found.join(looked_up, "_row", "left")
            .select(*rest, (F.col("n_best") + F.coalesce("_best", zero)).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("_count", zero)).alias("count_sum")))


def aligned_documents(docs: DataFrame, byte_tokens: dict[bytes, int], piece_model: bytes,
                      shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Per document: its tokens, groups and links, how common the links are, a digest of the groups."""
    found = F.col("alignment")
    aligned = written(align_texts(docs.select("doc_id", "text"), byte_tokens, piece_model).select(
        "doc_id", found["n_a"].alias("n_a"), found["n_b"].alias("n_b"),
        F.size(found["links"]).cast("long").alias("n_groups"), F.size(found["links"]).cast("long").alias("n_links"),
        F.when(found["n_a"] > 0, F.sha2(found["groups"], 256)).otherwise("").alias("groups_sha256"),
        found["links"].alias("links")), "aligned_documents")
    b_size = len(sentencepiece.SentencePieceProcessor(model_proto=piece_model))
    return count_links(aligned, b_size, shared_pairs=shared_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all ``documents`` between the two vocabularies in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        piece_model = file.read()
    return aligned_documents(read_table(spark, data_dir, "documents"),
                             byte_level_tokens(os.path.join(folder, BYTE_FILE)), piece_model)
