"""Sorting, global top-N and per-group top-N with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending(order: str) -> bool:
    """Parse a sort direction: ``"asc"`` or ``"desc"`` in any case.

    Anything else raises ``ValueError``.
    """
    if not isinstance(order, str) or order.lower() not in ("asc", "desc"):
        raise ValueError(f"sort order must be 'asc' or 'desc', got {order!r}")
    return order.lower() == "desc"


def _sort_key(c: str | Column, desc: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if desc else col.asc_nulls_first()


def sort_by(
    df: DataFrame,
    measure: str,
    order: str = "desc",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Sort on ``measure`` in the given direction, ties broken by ascending columns."""
    desc = descending(order)
    keys = [_sort_key(measure, desc), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    return df.orderBy(*keys)


def top_n(
    df: DataFrame,
    measure: str,
    n: int = 10,
    order: str = "desc",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """At most ``n`` rows with the largest (or smallest) ``measure``, sorted.

    Spark plans this as ``TakeOrderedAndProject``: every partition keeps its
    own top ``n`` and only those rows meet in one task, so the cost does not
    grow with the input beyond one scan. Ties that straddle the cut are
    broken by the ascending ``tiebreak`` columns, which makes the result
    deterministic.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return sort_by(df, measure, order, tiebreak).limit(n)


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    order: str = "desc",
    name: str = "rank",
) -> DataFrame:
    """Add ``rank``: 1 + the number of rows of the same group ranked strictly ahead.

    Ties share a rank and leave gaps. The window shuffles on the group keys;
    groups hold one row per distinct key of an aggregated table, so a hot
    group costs no more than its number of distinct partners.
    """
    desc = descending(order)
    w = Window.partitionBy(*group).orderBy(_sort_key(measure, desc))
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    n: int = 10,
    order: str = "desc",
    name: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``n``, ties kept.

    A group can return more than ``n`` rows when counts tie at the cut.
    Catalyst turns ``rank <= n`` into a ``WindowGroupLimit`` that trims each
    group before the window is computed.
    """
    ranked = rank_within(df, group, measure, order, name)
    return ranked.where(F.col(name) <= n)
