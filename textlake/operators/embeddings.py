"""Fixed word vectors turned into row features: element-wise max pooling and flattening.

A token takes the vector of the equal word; a missing word or a null vector is a vector of
zeros. Joins go through Spark's planner, so the vector table is broadcast only when its size
estimate is under the broadcast threshold. When it is shuffled instead, rows without a word
(empty rows and left padding) join under a null key spread over salts, so they cannot gather in
one task; frequent words are pre-aggregated where the result allows it (coverage counts, distinct
words for max pooling) and otherwise left to adaptive skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_DIM = 16
SALT_BUCKETS = 1024


def _zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def _vectors(vectors: DataFrame, word: str, vector: str) -> DataFrame:
    return vectors.where(F.col(vector).isNotNull()).select(
        F.col(word).alias("_word"), F.col(vector).alias("_vec"))


def _lookup(occ: DataFrame, vectors: DataFrame, word: str, vector: str,
            spread: Sequence[str]) -> DataFrame:
    """Left join of word occurrences (column ``_word``) with the vectors; ``_vec`` is null for a
    missing word. Null words never match, so they are salted by ``spread`` instead of all
    hashing to one partition."""
    spread_hash = F.xxhash64(*spread) if spread else F.lit(0)
    salt = F.when(F.col("_word").isNull(), F.pmod(spread_hash, F.lit(SALT_BUCKETS))) \
        .otherwise(F.lit(0)).cast("int")
    table = _vectors(vectors, word, vector).withColumn("_salt", F.lit(0))
    return occ.withColumn("_salt", salt).join(table, ["_word", "_salt"], "left").drop("_salt")


def max_pool(df: DataFrame, vectors: DataFrame, keys: Sequence[str], tokens: str = "tokens",
             carry: Sequence[str] = (), dim: int = VECTOR_DIM, word: str = "word",
             vector: str = "vector", out: str = "features") -> DataFrame:
    """Per row, the maximum of each dimension over its tokens' vectors (zeros for no token).

    The maximum ignores repeats, so distinct tokens per row are joined, not occurrences. They are
    found within the row, so that no task holds the words of many rows at once.
    """
    keys, carry = list(keys), list(carry)
    occ = df.select(*keys, *carry, F.explode_outer(F.array_distinct(tokens)).alias("_word"))
    hit = _lookup(occ, vectors, word, vector, keys)
    dims = [F.max(F.coalesce(F.col("_vec")[i], F.lit(0.0).cast("float"))).alias(f"_d{i}")
            for i in range(dim)]
    return (hit.groupBy(*keys, *carry).agg(*dims)
            .select(*keys, *carry, F.array(*[F.col(f"_d{i}") for i in range(dim)]).alias(out)))


def flatten_last(df: DataFrame, vectors: DataFrame, keys: Sequence[str], tokens: str = "tokens",
                 carry: Sequence[str] = (), positions: int = 50, dim: int = VECTOR_DIM,
                 word: str = "word", vector: str = "vector", out: str = "features") -> DataFrame:
    """Concatenated vectors of the last ``positions`` tokens, left-padded with zero vectors."""
    keys, carry = list(keys), list(carry)
    padded = F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), positions),
                              F.coalesce(F.col(tokens), F.array().cast("array<string>"))),
                     -positions, positions)
    occ = df.select(*keys, *carry, F.posexplode(padded).alias("_pos", "_word"))
    hit = _lookup(occ, vectors, word, vector, keys + ["_pos"])
    vec = F.coalesce(F.transform(F.col("_vec"), lambda x: F.coalesce(x, F.lit(0.0).cast("float"))),
                     _zeros(dim))
    grouped = hit.groupBy(*keys, *carry).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), vec.alias("v")))).alias("_p"))
    return grouped.select(*keys, *carry,
                          F.flatten(F.transform("_p", lambda p: p["v"])).alias(out))


def coverage(df: DataFrame, vectors: DataFrame, by: Sequence[str], tokens: str = "tokens",
             word: str = "word", vector: str = "vector") -> DataFrame:
    """Per group: token occurrences, those with a vector, and their share (0 when none).

    Occurrences are counted per distinct token before the join, so the join sees each token
    once per group.
    """
    by = list(by)
    counts = (df.select(*by, F.explode_outer(tokens).alias("_word"))
              .groupBy(*by, "_word").agg(F.count("_word").alias("_n")))
    hit = _lookup(counts, vectors, word, vector, by).withColumn("_has",
                                                                 F.col("_vec").isNotNull())
    agg = hit.groupBy(*by).agg(
        F.sum("_n").cast("long").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("_has"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("n_covered"))
    share = F.when(F.col("n_tokens") > 0, F.col("n_covered") / F.col("n_tokens")).otherwise(0.0)
    return agg.select(*by, "n_tokens", "n_covered", share.alias("share"))
