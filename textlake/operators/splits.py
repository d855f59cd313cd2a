"""Reproducible sampling and splits with exact sizes.

Rows are ordered by the lower-case hex md5 of ``'<seed>:<key parts joined by :>'`` and then by
the key, so a split depends on no partitioning and can be recomputed by any engine. Sizes are
found with :func:`textlake.operators.ranking.kth_cutoffs` over the key columns only; the split
itself is then a comparison with the cutoff, applied to the full rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.operators.ranking import (
    at_or_below,
    kth_cutoffs,
    md5_radix,
    radix_stats,
    seeded_md5,
)

_HASH = "_split_md5"


def _dec(x) -> Decimal:
    return Decimal(str(x))


def round_half_even(frac: float, n: int) -> int:
    return int((_dec(frac) * n).to_integral_value(ROUND_HALF_EVEN))


def ceil_of(frac: float, n: int) -> int:
    return int((_dec(frac) * n).to_integral_value(ROUND_CEILING))


def stratified_quotas(counts: Mapping, n_out: int) -> dict:
    """Rows each class keeps when ``n_out`` of the ``N`` rows leave, keeping class proportions.

    Each class keeps ``floor(n_class * (N - n_out) / N)``; leftover places go to the largest
    remainders, ties to the smaller class value.
    """
    total = sum(counts.values())
    n_keep = total - n_out
    quotas, remainders = {}, []
    for cls in sorted(counts):
        exact = Decimal(counts[cls] * n_keep) / Decimal(total)
        base = int(exact.to_integral_value(ROUND_FLOOR))
        quotas[cls] = base
        remainders.append((-(exact - base), cls))
    leftover = n_keep - sum(quotas.values())
    for _, cls in sorted(remainders)[:leftover]:
        quotas[cls] += 1
    return quotas


def _check_classes(counts: Mapping) -> None:
    small = sorted(c for c, n in counts.items() if n < 2)
    if small:
        raise ValueError(f"classes {small} have fewer than 2 rows; cannot stratify")


def _keys(df: DataFrame, key_cols: Sequence[str], seed, label: str | None) -> DataFrame:
    cols = list(key_cols) + ([label] if label and label not in key_cols else [])
    return df.select(*cols).withColumn(_HASH, seeded_md5(seed, *key_cols))


def sample_exact(df: DataFrame, frac: float = 0.8, seed: int = 100,
                 key_cols: Sequence[str] = ("doc_id",), name: str = "split",
                 inside: str = "train", outside: str = "holdout",
                 keys: DataFrame | None = None) -> DataFrame:
    """Tag exactly ``round_half_even(frac * N)`` rows ``inside`` and the rest ``outside``."""
    key_cols = list(key_cols)
    src = keys if keys is not None else df.select(*key_cols)
    keyed = _keys(src, key_cols, seed, None)
    radix = md5_radix(F.col(_HASH))
    stats = radix_stats(keyed, radix)
    n = stats[None][2] if stats else 0
    k = round_half_even(frac, n)
    order = [_HASH] + key_cols
    cut = kth_cutoffs(keyed, order, {None: k}, radix, stats=stats)
    flag = at_or_below(cut, order)
    return (df.withColumn(_HASH, seeded_md5(seed, *key_cols))
            .withColumn(name, F.when(flag, F.lit(inside)).otherwise(F.lit(outside)))
            .drop(_HASH))


def holdout_complement(df: DataFrame, sample: DataFrame,
                       key: str | Sequence[str] = "doc_id") -> DataFrame:
    """Rows of ``df`` whose key is not in ``sample``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(sample.select(*keys), keys, "left_anti")


def stratified_split(df: DataFrame, test_size: float, seed: int = 42,
                     key_cols: Sequence[str] = ("doc_id",), label: str = "label",
                     name: str = "split", inside: str = "train", outside: str = "test",
                     keys: DataFrame | None = None, strict: bool = True) -> DataFrame:
    """Two-way split that keeps class proportions: ``ceil(test_size * N)`` rows go ``outside``."""
    key_cols = list(key_cols)
    src = keys if keys is not None else df.select(*(key_cols + [label]))
    keyed = _keys(src, key_cols, seed, label)
    flag = _stratified_flag(keyed, key_cols, label, test_size, strict)
    return (df.withColumn(_HASH, seeded_md5(seed, *key_cols))
            .withColumn(name, F.when(flag, F.lit(inside)).otherwise(F.lit(outside)))
            .drop(_HASH))


def _stratified_flag(keyed: DataFrame, key_cols: list[str], label: str, frac_out: float,
                     strict: bool = True):
    """Cutoff flag of a stratified draw that keeps all but ``ceil(frac_out * N)`` rows. With
    ``strict``, classes below 2 rows or a side smaller than the number of classes raise."""
    radix = md5_radix(F.col(_HASH))
    stats = radix_stats(keyed, radix, label)
    counts = {g: n for g, (_, _, n) in stats.items()}
    n_out = ceil_of(frac_out, sum(counts.values()))
    if strict:
        _check_classes(counts)
    quotas = stratified_quotas(counts, n_out)
    order = [_HASH] + key_cols
    cut = kth_cutoffs(keyed, order, quotas, radix, group_col=label, stats=stats)
    return at_or_below(cut, order, group_col=label)


def three_way_split(df: DataFrame, test_size: float = 0.2, val_size: float = 0.3, seed: int = 42,
                    key_cols: Sequence[str] = ("doc_id",), label: str = "label",
                    name: str = "split", keys: DataFrame | None = None) -> DataFrame:
    """Disjoint stratified train, validation and test sets, seeded.

    The first draw sets ``ceil(test_size * N)`` rows aside as test; the second draw, on the kept
    rows only, sets ``ceil(val_size * M)`` of them aside as validation. Both draws reduce to
    cutoff comparisons, so the full rows are tagged without a join or shuffle.
    """
    key_cols = list(key_cols)
    src = keys if keys is not None else df.select(*(key_cols + [label]))
    keyed = _keys(src, key_cols, seed, label)
    kept = _stratified_flag(keyed, key_cols, label, test_size)
    train = _stratified_flag(keyed.where(kept), key_cols, label, val_size)
    return (df.withColumn(_HASH, seeded_md5(seed, *key_cols))
            .withColumn(name, F.when(~kept, F.lit("test")).when(train, F.lit("train"))
                        .otherwise(F.lit("validation")))
            .drop(_HASH))


def tail_split(df: DataFrame, frac: float = 0.3, order_col: str = "doc_id", name: str = "split",
               inside: str = "train", outside: str = "validation",
               keys: DataFrame | None = None) -> DataFrame:
    """The first ``floor(N * (1 - frac))`` rows by ``order_col`` train and the rest validate."""
    src = keys if keys is not None else df.select(order_col)
    radix = F.col(order_col).cast("long")
    stats = radix_stats(src, radix)
    n = stats[None][2] if stats else 0
    k = n - ceil_of(frac, n)
    cut = kth_cutoffs(src, [order_col], {None: k}, radix, stats=stats)
    flag = at_or_below(cut, [order_col])
    return df.withColumn(name, F.when(flag, F.lit(inside)).otherwise(F.lit(outside)))
