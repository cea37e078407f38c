"""Whole flight rows in few columns, for grouping by all 31 columns.

Grouping and shuffling 31 separate columns takes over 300 bytes a row, mostly
padding. Packed rows hold the whole numbers in one array and the lesser texts in
one text; the carrier and both airports stay columns, as most reports group by
them. Equal packed rows mean equal rows, NULL equal to NULL, and every value comes
back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.schemas import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS

CODES = ["airline", "origin_airport", "destination_airport"]
NUMBERS = [name for name, dtype in FLIGHT_COLUMNS if isinstance(dtype, T.IntegerType)]
TEXTS = [name for name in FLIGHT_COLUMN_NAMES if name not in (*CODES, *NUMBERS)]
PACKED = [*CODES, "numbers", "texts"]

# Control characters: what stands for NULL, what begins an escaped character, what divides texts.
NULL_TEXT, ESCAPE, SEPARATOR = "\x1d", "\x1e", "\x1f"
ESCAPED = {ESCAPE: f"{ESCAPE}0", NULL_TEXT: f"{ESCAPE}1", SEPARATOR: f"{ESCAPE}2"}


def _escaped(text: Column) -> Column:
    for plain, escaped in ESCAPED.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescaped(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPED.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def pack_flight() -> list[Column]:
    """The 31 columns of a flight as the columns ``PACKED``."""
    texts = F.concat_ws(SEPARATOR, *[F.coalesce(_escaped(F.col(name)), F.lit(NULL_TEXT)) for name in TEXTS])
    return [*map(F.col, CODES), F.array(*NUMBERS).alias("numbers"), texts.alias("texts")]


def flight_digest() -> Column:
    """The SHA-256 digest of all 31 columns of a flight, as 32 bytes; NULL differs from every value."""
    columns = [_escaped(F.col(name)) if name in (*CODES, *TEXTS) else F.col(name).cast("string") for name in FLIGHT_COLUMN_NAMES]
    whole = F.concat_ws(SEPARATOR, *[F.coalesce(column, F.lit(NULL_TEXT)) for column in columns])
    return F.unhex(F.sha2(whole, 256))


def flight_key() -> list[Column]:
    """A 128-bit hash of all 31 columns of a flight, as the numbers ``key_1`` and ``key_2``.

    NULL differs from every value. That two different flights among a billion share
    their key has a chance of about one in 10^20.
    """
    values = [part for name in FLIGHT_COLUMN_NAMES for part in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(i), *values).alias(f"key_{i}") for i in (1, 2)]


def unpack_flights(packed: DataFrame) -> DataFrame:
    """The 31 columns of the flights whose packed rows are given; other columns follow."""
    others = [name for name in packed.columns if name not in PACKED]
    parts = packed.select(*CODES, "numbers", F.split("texts", SEPARATOR, -1).alias("texts"), *others)
    columns = {name: F.col(name) for name in CODES}
    columns |= {name: F.get("numbers", F.lit(i)).alias(name) for i, name in enumerate(NUMBERS)}
    for i, name in enumerate(TEXTS):
        text = F.get("texts", F.lit(i))
        columns[name] = F.when(text != NULL_TEXT, _unescaped(text)).alias(name)
    return parts.select(*[columns[name] for name in FLIGHT_COLUMN_NAMES], *others)
