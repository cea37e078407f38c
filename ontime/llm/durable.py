"""Cut a plan's lineage at a point that survives lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.sources import workspace


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query run meanwhile are removed at its end, as only its saved result is read again."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there.

    Spark removes the files when the result is no longer referenced.
    """
    workspace.checkpoint_root(df.sparkSession)
    with _shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()  # the setting holds for queries planned from now on


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a saved table of narrow rows for broadcasting if it has at most ``max_rows``; else Spark shuffles it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def written(df: DataFrame, label: str) -> DataFrame:
    """Compute a wide ``df`` once into a Parquet table in the shared folder, which takes less room than a checkpoint.

    The table stays there, as its reader may outlive the session.
    """
    path = f"{workspace.fresh_folder(df.sparkSession, label)}/table"
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
