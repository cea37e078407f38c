"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def bind_by_position(df: DataFrame, fields) -> DataFrame:
    """Bind a table's columns to declared ``(name, type)`` fields by position.

    Column names of the input are ignored: its i-th column becomes the i-th
    field, cast to the field's type. Missing trailing columns become NULL and
    extra columns are dropped, as a typed CSV scan does.
    """
    cols = []
    for i, (name, dtype) in enumerate(fields):
        if i < len(df.columns):
            cols.append(F.col(f"`{df.columns[i]}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


_conform = bind_by_position


def read_flights(spark: SparkSession, folder: str, name: str = "flights") -> DataFrame:
    """A flight delivery with the fixed 31-column schema."""
    return _conform(read_table(spark, folder, name), FLIGHT_COLUMNS)


def read_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "airlines"), [(f.name, f.dataType) for f in AIRLINES_SCHEMA])


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "airports"), [(f.name, f.dataType) for f in AIRPORTS_SCHEMA])


def mark_of(mark_table: DataFrame) -> dt.date | None:
    """The high-water mark held by a mark table: its ``right_bound_date``.

    A mark table has one row; the latest right bound is taken should it hold
    more. None when the table is empty.
    """
    row = mark_table.agg(F.max("right_bound_date").alias("mark")).first()
    return row["mark"] if row is not None else None
