"""Counting and one-pass conditional totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.shares import positive_flag, positive_part


def stack_columns(df: DataFrame, columns: Sequence[str], name: str, keep: Sequence[str] = ()) -> DataFrame:
    """One output row per input row and column in ``columns``, the value in ``name``.

    ``keep`` columns are carried along. This is UNION ALL of the projections
    in a single scan (``explode`` of an array), so a row whose columns hold
    the same value contributes it once per column.
    """
    return df.select(*keep, F.explode(F.array(*[F.col(c) for c in columns])).alias(name))


def count_across(
    df: DataFrame,
    columns: Sequence[str],
    name: str,
    weight: str | Column | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Count rows per value appearing in any of ``columns`` (NULL is a value).

    With ``weight``, sums that column instead of counting rows, which lets a
    pre-aggregated table be counted without expanding it.
    """
    if weight is None:
        stacked = stack_columns(df, columns, name)
        return stacked.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    w = F.col(weight) if isinstance(weight, str) else weight
    stacked = df.select(w.alias("__w"), F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
    return stacked.groupBy(name).agg(F.sum("__w").cast("long").alias(count_name))


def positive_totals(
    df: DataFrame,
    sums: Sequence[tuple[str, str]],
    counts: Sequence[tuple[str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sums of positive values and counts of positive values, in one pass.

    ``sums`` and ``counts`` pair an output name with an input column. NULL and
    negative values add 0. With no keys the result is one row, all NULL when
    ``df`` is empty; with keys, one row per group.
    """
    aggs = [F.sum(positive_part(c)).cast("long").alias(out) for out, c in sums]
    aggs += [F.sum(positive_flag(c)).cast("long").alias(out) for out, c in counts]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)
