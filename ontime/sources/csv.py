"""Comma-separated text scans and sinks with fixed schemas.

Scans never infer a schema: columns bind by position, header names are
ignored, short lines are padded with NULL and extra fields dropped. Integer
text with leading zeros parses; text that is not a 32-bit integer becomes
NULL. Sinks keep leading and trailing blanks, which Spark would otherwise
trim on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read a file or folder of delimited text with a declared schema.

    ``schema`` is a ``StructType`` or a DDL string such as ``"a string, n bigint"``.
    With ``multi_line``, quoted text may hold line breaks; each file is then read
    by one task, so leave it off for large files. ``options`` are further ones of Spark's reader.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .options(**options)
        .csv(path)
    )


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """As :func:`read_csv` with line breaks in texts, but a quoted empty field is an empty string and not NULL."""
    empty = "\0"  # stands for it while Spark reads the file
    table = read_csv(spark, path, schema, multi_line=True, emptyValue=empty, **options)
    return table.replace(empty, "", [name for name, kind in table.dtypes if kind == "string"])


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    sep: str = ",",
    header: bool = True,
    rows_per_file: int = 500_000,
) -> None:
    """Write a folder of delimited text part files with a header line each.

    A file has at most ``rows_per_file`` rows: a scan that allows line breaks in
    texts can't divide a file between tasks.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_flights_csv(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, multi_line: bool = False
) -> DataFrame:
    """A flight delivery from delimited text, bound to the fixed 31-column schema.

    Set ``multi_line`` where texts may hold line breaks; without it such a flight comes back as two rows.
    """
    from ontime.schemas import FLIGHTS_SCHEMA

    return read_csv(spark, path, FLIGHTS_SCHEMA, sep=sep, header=header, multi_line=multi_line)


def read_sources(spark: SparkSession, directory: str, sep: str = ",") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of a delivery directory: ``flights.csv``, ``airlines.csv`` and
    ``airports.csv`` (files or folders of part files), each with its fixed schema."""
    from ontime.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA

    root = directory.rstrip("/")
    return (
        read_flights_csv(spark, f"{root}/flights.csv", sep=sep),
        read_csv(spark, f"{root}/airlines.csv", AIRLINES_SCHEMA, sep=sep),
        read_csv(spark, f"{root}/airports.csv", AIRPORTS_SCHEMA, sep=sep),
    )
