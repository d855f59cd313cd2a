"""Chunking and cleaning of documents.

Chunks are built from raw words: the text is split on runs of white space, cut into
non-overlapping blocks of ``n`` words (the last may be shorter) and each block is rejoined with
single spaces. The order is split, chunk, clean, so an article never spans train and holdout
and block boundaries count raw words. The word array is bound to a column once and then used
by the lambda, so the regular expression runs once per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import clean_text, tokenize_whitespace

_WORDS = "_words"


def chunk_words(df: DataFrame, n: int = 500, text: str = "text",
                chunk_id: str = "chunk_id") -> DataFrame:
    """One row per block of ``n`` raw words; null, empty or blank text gives no rows.

    ``chunk_id`` counts from 0 within each document. All other columns are carried along.
    """
    if n < 1:
        raise ValueError("chunk size must be positive")
    words = F.col(_WORDS)
    starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(n))
    blocks = F.when(F.size(words) > 0, F.transform(
        starts, lambda i: F.array_join(F.slice(words, i + 1, F.lit(n)), " ")))
    others = [c for c in df.columns if c != text]
    return (df.withColumn(_WORDS, tokenize_whitespace(F.col(text)))
            .select(*others, F.posexplode(blocks).alias(chunk_id, text)))


def clean_chunks(df: DataFrame, text: str = "text", html_first: bool = False) -> DataFrame:
    """Overwrite ``text`` with its cleaned form (see :func:`textlake.functions.clean_text`)."""
    return df.withColumn(text, clean_text(F.col(text), html_first=html_first))


def token_counts(df: DataFrame, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of white-space tokens of ``text`` (0 for null)."""
    return df.withColumn(name, F.greatest(F.size(tokenize_whitespace(F.col(text))), F.lit(0)))
