"""Exact order statistics without a single-partition window.

``kth_cutoffs`` finds, per group, the row of rank k under a total order by histogram refinement
(a distributed radix select). Each round is one small aggregate over the key columns only, with
map-side partial aggregation; the driver sees at most ``buckets`` counts per group, never rows.
Once the open range of a group holds at most ``exact_rows`` rows, those rows alone are ranked
with a window, one group per task. A row then belongs to the lowest k exactly when it compares at
or below the cutoff, a plain expression that needs no shuffle of the data itself.

``global_row_number`` numbers all rows of a table by a total order: it range-partitions the rows
(balanced by sampling, so hot values do not pile up), sorts within partitions, cuts the lineage
with a checkpoint and adds per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_rank_group"
_RADIX = "_rank_radix"


def md5_radix(hex_col: Column) -> Column:
    """A non-negative 60-bit integer from the first 15 hex digits; monotone in the hex order."""
    return F.conv(F.substring(hex_col, 1, 15), 16, 10).cast("long")


def seeded_md5(seed: int | str, *parts: Column | str) -> Column:
    """Lower-case hex md5 of ``'<seed>:<part1>:<part2>...'``."""
    cols = [F.lit(f"{seed}")]
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        cols += [F.lit(":"), c.cast("string")]
    return F.md5(F.concat(*cols))


def lexicographic_le(cols: Sequence[str], values: Sequence) -> Column:
    """``(cols) <= (values)`` in lexicographic order, all ascending and non-null."""
    expr = F.col(cols[-1]) <= F.lit(values[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(values[:-1])):
        expr = (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & expr)
    return expr


def _bucket_of(lo: int, width: int) -> Column:
    # Exact integers: the distance between two longs can exceed a long, and doubles round it.
    offset = F.col(_RADIX).cast("decimal(20,0)") - F.lit(lo)
    return F.call_function("div", offset, F.lit(width))


def radix_stats(df: DataFrame, radix: Column, group_col: str | None = None) -> dict:
    """Per group value (``None`` without a group column): ``(lo, hi, n)``, the smallest and
    largest radix and the row count, in one small aggregate."""
    gcol = F.col(group_col) if group_col else F.lit(None)
    rows = df.groupBy(gcol.alias(_GROUP)).agg(
        F.min(radix).alias("lo"), F.max(radix).alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    return {r[_GROUP]: (int(r["lo"]), int(r["hi"]), int(r["n"])) for r in rows}


def kth_cutoffs(df: DataFrame, order_cols: Sequence[str], ranks: Mapping, radix: Column,
                group_col: str | None = None, buckets: int = 4096,
                exact_rows: int = 2_000_000, stats: Mapping | None = None) -> dict:
    """Per group, the values of ``order_cols`` of the row ranked ``ranks[group]`` (from 1).

    ``order_cols`` must give a total order with unique, non-null values, and ``radix`` must be a
    long that never decreases along that order. Groups whose rank is below 1 map to ``None``.
    ``stats`` may pass the :func:`radix_stats` of ``df`` when the caller has them already.
    """
    order_cols = list(order_cols)
    gcol = F.col(group_col) if group_col else F.lit(0)
    keyed = df.select(gcol.alias(_GROUP), radix.alias(_RADIX), *order_cols)
    wanted = {g: int(k) for g, k in ranks.items() if k is not None and int(k) >= 1}
    result: dict = {g: None for g in ranks}
    if not wanted:
        return result
    gkey = {g: (0 if group_col is None else g) for g in wanted}

    if stats is None:
        found = (keyed.where(F.col(_GROUP).isin(list(gkey.values())))
                 .groupBy(_GROUP).agg(F.count(F.lit(1)).alias("n"), F.min(_RADIX).alias("lo"),
                                      F.max(_RADIX).alias("hi")).collect())
        by_key = {r[_GROUP]: (int(r["lo"]), int(r["hi"]), int(r["n"])) for r in found}
    else:
        by_key = {gkey[g]: tuple(stats[g]) for g in wanted}
    state = {}
    for g, k in wanted.items():
        lo, hi, n = by_key[gkey[g]]
        if k > n:
            raise ValueError(f"rank {k} exceeds the {n} rows of group {g!r}")
        state[g] = [lo, hi, k, n]

    while any(n > exact_rows and hi > lo for lo, hi, _, n in state.values()):
        refine = {g: s for g, s in state.items() if s[3] > exact_rows and s[1] > s[0]}
        case, cond = None, None
        widths = {}
        for g, (lo, hi, _, _) in refine.items():
            width = -(-(hi - lo + 1) // buckets)
            widths[g] = width
            hit = (F.col(_GROUP) == F.lit(gkey[g])) & F.col(_RADIX).between(lo, hi)
            cond = hit if cond is None else cond | hit
            b = _bucket_of(lo, width)
            case = F.when(hit, b) if case is None else case.when(hit, b)
        hist = (keyed.where(cond).withColumn("_b", case)
                .groupBy(_GROUP, "_b").count().collect())
        per_group: dict = {}
        for row in hist:
            per_group.setdefault(row[_GROUP], []).append((int(row["_b"]), int(row["count"])))
        for g, s in refine.items():
            lo, hi, r, _ = s
            before = 0
            for b, c in sorted(per_group[gkey[g]]):
                if before + c >= r:
                    width = widths[g]
                    state[g] = [lo + b * width, min(hi, lo + (b + 1) * width - 1), r - before, c]
                    break
                before += c

    cond, pick = None, None
    for g, (lo, hi, r, _) in state.items():
        hit = (F.col(_GROUP) == F.lit(gkey[g])) & F.col(_RADIX).between(lo, hi)
        cond = hit if cond is None else cond | hit
        want = F.col(_GROUP) == F.lit(gkey[g])
        pick = F.when(want, F.lit(r)) if pick is None else pick.when(want, F.lit(r))
    w = Window.partitionBy(_GROUP).orderBy(*order_cols)
    rows = (keyed.where(cond).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == pick).select(_GROUP, *order_cols).collect())
    found = {r[_GROUP]: tuple(r[c] for c in order_cols) for r in rows}
    for g in wanted:
        result[g] = found[gkey[g]]
    return result


def at_or_below(cutoffs: Mapping, order_cols: Sequence[str],
                group_col: str | None = None) -> Column:
    """Boolean column: the row compares at or below its group's cutoff (false for ``None``)."""
    order_cols = list(order_cols)
    if group_col is None:
        cut = cutoffs.get(None)
        return F.lit(False) if cut is None else lexicographic_le(order_cols, cut)
    expr = None
    for g, cut in cutoffs.items():
        inside = F.lit(False) if cut is None else lexicographic_le(order_cols, cut)
        hit = F.col(group_col) == F.lit(g)
        expr = F.when(hit, inside) if expr is None else expr.when(hit, inside)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, key: str, parts: int = 64) -> DataFrame:
    """The first ``n`` rows by ``order``, as ``orderBy(...).limit(n)`` finds them.

    A plain limit sends up to ``n`` rows of every partition to one task. Here the rows are first cut
    down within ``parts`` parts, dealt out by a hash of ``key``, so the last task gets at most
    ``parts * n`` rows, however large the table is.
    """
    within = Window.partitionBy(F.pmod(F.xxhash64(key), F.lit(parts))).orderBy(*order)
    return (df.withColumn("_place", F.row_number().over(within)).where(F.col("_place") <= n)
            .drop("_place").orderBy(*order).limit(n))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..N by ``order`` (which must be a total order) without a global window.

    The range exchange is balanced by sampling; the checkpoint fixes each row's partition and
    position so that the offsets computed from it stay valid if a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33)))
    fixed = ranged.checkpoint(eager=True)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single ordered window over it is cheap.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = fixed.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long")).drop(
        "_pid", "_pos", "_off")
