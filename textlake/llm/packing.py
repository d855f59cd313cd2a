"""Packed training sequences: documents' token ids laid into rows of equal length with little waste.

Each task packs its own documents, a block at a time: longest first, each into the fullest row that
still has room. A segment tree over the rows' free space finds that row. Documents longer than a row
are split without loss, and the segments of a row say where each comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from textlake.llm.byte_bpe import SPLIT_PATTERN, default_ranks
from textlake.llm.common import read_table
from textlake.session import ship_package

ROW_TOKENS = 2048
#: Tokens that a task holds and packs together; bounds its memory.
BLOCK_TOKENS = 4_000_000


class FreeSpace:
    """Open rows by free space, in a segment tree that counts the rows below each node."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger here, go up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: list[int], row_tokens: int) -> list[list[int]]:
    """Rows of positions in ``sizes`` (none over ``row_tokens``), packed best-fit decreasing."""
    free, rows = FreeSpace(row_tokens), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, space = free.take(sizes[i]) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > sizes[i]:
            free.add(row, space - sizes[i])
    return rows


def pack_texts(docs: DataFrame, ranks: dict[bytes, int], end_id: int, id_col: str = "doc_id",
               text_col: str = "text", row_tokens: int = ROW_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` ids from all texts, each text followed by ``end_id``.

    ``token_ids``: little-endian 32-bit ids, padded with ``end_id``. ``cumulative_lengths``: segment
    borders from 0 to the end of the text. ``position_resets``: where positions start from 0 again,
    once for each segment. ``doc_ids`` and ``doc_offsets``: each segment's document and its first
    token there. Null and empty texts give the end alone; null ids stay null; repeated rows are
    packed again; an empty table gives no rows. Only the two named columns are read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        pieces = [(i, start) for i, t in enumerate(texts) for start in range(0, len(t), row_tokens)]
        sizes = [min(row_tokens, len(texts[i]) - start) for i, start in pieces]
        out: list[list] = [[], [], [], [], []]
        for row in best_fit(sizes, row_tokens):
            matrix = np.full(row_tokens, end_id, "<i4")
            ends = np.cumsum([0, *(sizes[p] for p in row)]).tolist()
            for p, start in zip(row, ends):
                i, offset = pieces[p]
                matrix[start:start + sizes[p]] = texts[i][offset:offset + row_tokens]
            for column, value in zip(out, (matrix.tobytes(), ends, ends[:-1], [ids[pieces[p][0]] for p in row],
                                           [pieces[p][1] for p in row])):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                                                  pa.list_(kind), pa.list_(pa.int64())))],
            ["token_ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal kind
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                   special_tokens={}).encode_ordinary
        ids, texts, held = [], [], 0
        for batch in batches:
            kind = batch.schema.types[0]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), end_id], np.int32)
                ids.append(doc)
                texts.append(tokens)
                held += len(tokens)
                if held >= block_tokens:
                    yield packed(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield packed(ids, texts)

    kind = pa.int64()
    rows = docs.select(id_col, text_col)
    name = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(pack, "token_ids binary, cumulative_lengths array<int>, position_resets array<int>, "
                                 f"doc_ids array<{name}>, doc_offsets array<bigint>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in rows of 2,048 ids of the vocabulary in ``TOKENIZER_DIR``; the first id after
    the vocabulary ends each document."""
    ranks = default_ranks()
    return pack_texts(read_table(spark, data_dir, "documents"), ranks, end_id=max(ranks.values()) + 1)
