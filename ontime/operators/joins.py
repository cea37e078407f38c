"""Lookups of codes in reference tables.

Spark chooses the join: it broadcasts a reference table whose size in bytes is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reference_table(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Prepare a lookup side: whole-row repeats removed, then ``key`` and ``columns``.

    Rows are deduplicated before the projection, so two rows that differ
    only in a dropped column both stay.
    """
    return df.distinct().select(key, *columns)


def lookup(
    df: DataFrame,
    reference: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Attach ``columns`` of ``reference`` to ``df`` where ``left_key = right_key``.

    Keys compare exactly (case and blanks matter) and a NULL key matches
    nothing. A left lookup keeps unmatched rows with NULLs; a key with two
    reference rows yields two rows.
    """
    ref = reference.select(F.col(right_key).alias("__lookup_key"), *columns)
    joined = df.join(ref, df[left_key] == ref["__lookup_key"], how)
    return joined.drop("__lookup_key")
