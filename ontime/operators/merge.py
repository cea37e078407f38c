"""Merges of additive state: stored counts plus the counts of a new delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(
    old: DataFrame | None,
    new: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("count",),
) -> DataFrame:
    """Sum the measures of ``old`` and ``new`` per key, keeping keys from either side.

    A key missing on one side counts 0 there, NULL keys match each other and
    keys compare exactly. Sums are 64-bit. The union is aggregated with a
    partial (map-side) step, so a hot key is summed locally before the
    shuffle and the shuffle carries at most one row per key per partition.
    """
    cols = [*keys, *measures]
    new = new.select(*[F.col(k) for k in keys], *[F.col(m).cast("long").alias(m) for m in measures])
    if old is None:
        union = new
    else:
        old = old.select(*[F.col(k) for k in keys], *[F.col(m).cast("long").alias(m) for m in measures])
        union = old.unionByName(new)
    merged = union.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return merged.select(*cols)


def merge_totals(old: DataFrame | None, new: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Merge one-row totals: each measure is the sum of both sides.

    NULL on one side counts as missing; the result is NULL only when both
    sides are NULL (for example, no flights so far).
    """
    new = new.select(*[F.col(m).cast("long").alias(m) for m in measures])
    union = new if old is None else old.select(*[F.col(m).cast("long").alias(m) for m in measures]).unionByName(new)
    return union.agg(*[F.sum(m).alias(m) for m in measures])
