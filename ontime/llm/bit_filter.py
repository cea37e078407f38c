"""Tell rows that can't have a partner from the rest before a join, so that only the rest is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.durable import saved

#: Bits of a filter. Its table has one row per 64 of them: half a million at most, however many keys there are.
_BITS = 1 << 25


def with_possible(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``possible``: false only if no row of ``keys`` has this row's ``key``.

    Every key sets one bit by its hash, so some rows without a partner are
    taken for possible ones, more of them the more keys there are; a join must
    follow. ``df`` must not have columns named ``slot``, ``bits`` or ``possible``.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_BITS))
    slot, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    table = saved(keys.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or(one).alias("bits")))
    found = df.withColumn("slot", slot).join(F.broadcast(table), "slot", "left")
    return found.withColumn("possible", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("slot", "bits")
