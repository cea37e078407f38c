"""Operators on small tables built in the tests; all codes and counts are made up."""

import pytest
from pyspark.sql import functions as F

from ontime.operators import (
    count_across,
    descending,
    lookup,
    merge_counts,
    merge_totals,
    positive_totals,
    rank_within,
    reference_table,
    top_n,
    top_n_per_group,
)


def test_sort_direction_is_checked():
    assert descending("DESC") and descending("desc")
    assert not descending("Asc")
    with pytest.raises(ValueError):
        descending("up")


def test_rank_keeps_ties_and_gaps(spark):
    rows = [("A", "x", 5), ("A", "y", 5), ("A", "z", 3), ("A", "w", 1), ("B", "x", 2), (None, "q", 4), (None, "r", 4)]
    df = spark.createDataFrame(rows, "g string, k string, count long")
    got = {(r.g, r.k): r["rank"] for r in rank_within(df, ["g"], "count").collect()}
    assert got[("A", "x")] == got[("A", "y")] == 1 and got[("A", "z")] == 3 and got[("A", "w")] == 4
    assert got[(None, "q")] == got[(None, "r")] == 1
    bottom = {(r.g, r.k): r["rank"] for r in rank_within(df, ["g"], "count", "asc").collect()}
    assert bottom[("A", "w")] == 1 and bottom[("A", "x")] == 3


def test_top_n_per_group_keeps_ties_past_n(spark):
    rows = [("A", k, c) for k, c in [("a", 9), ("b", 7), ("c", 7), ("d", 1)]]
    df = spark.createDataFrame(rows, "g string, k string, count long")
    kept = sorted(r.k for r in top_n_per_group(df, ["g"], "count", n=2).collect())
    assert kept == ["a", "b", "c"]


def test_top_n_sorts_and_breaks_ties(spark):
    rows = [("b", 3), ("a", 3), ("c", 9), (None, 3), ("d", 1)]
    df = spark.createDataFrame(rows, "k string, count long")
    got = [tuple(r) for r in top_n(df, "count", 3, "desc", tiebreak=["k"]).collect()]
    assert got == [("c", 9), (None, 3), ("a", 3)]
    got = [tuple(r) for r in top_n(df, "count", 2, "asc", tiebreak=["k"]).collect()]
    assert got == [("d", 1), (None, 3)]


def test_merge_counts_keeps_every_key_and_null_keys(spark):
    old = spark.createDataFrame([("A", 3_000_000_000), (None, 2), ("b ", 1)], "k string, count long")
    new = spark.createDataFrame([("A", 2_000_000_000), (None, 5), ("B", 4)], "k string, count long")
    got = {r.k: r["count"] for r in merge_counts(old, new, ["k"]).collect()}
    assert got == {"A": 5_000_000_000, None: 7, "b ": 1, "B": 4}
    alone = {r.k: r["count"] for r in merge_counts(None, new, ["k"]).collect()}
    assert alone == {"A": 2_000_000_000, None: 5, "B": 4}


def test_merge_totals_treats_null_as_missing(spark):
    old = spark.createDataFrame([(10, None)], "a long, b long")
    new = spark.createDataFrame([(None, None)], "a long, b long")
    row = merge_totals(old, new, ["a", "b"]).first()
    assert (row.a, row.b) == (10, None)
    row = merge_totals(None, new, ["a", "b"]).first()
    assert (row.a, row.b) == (None, None)


def test_lookup_keeps_unknown_and_duplicated_codes(spark):
    counts = spark.createDataFrame([("AAA", 4), ("ZZZ", 2), (None, 1), ("aaa", 1)], "code string, count long")
    ref = spark.createDataFrame(
        [("AAA", "Alpha", "X"), ("AAA", "Alpha", "Y"), ("AAA", "Alpha", "X"), (None, "Nothing", "N")],
        "iata_code string, name string, city string",
    )
    # Repeats of a whole row collapse; rows differing in a dropped column both stay.
    names = reference_table(ref, "iata_code", ["name"])
    got = sorted(
        (r.code or "", r.name or "") for r in lookup(counts, names, "code", "iata_code", ["name"]).collect()
    )
    assert got == [("", ""), ("AAA", "Alpha"), ("AAA", "Alpha"), ("ZZZ", ""), ("aaa", "")]


def test_lookup_broadcasts_small_reference(spark):
    counts = spark.range(100).select(F.col("id").cast("string").alias("code"))
    ref = spark.createDataFrame([("1", "one")], "iata_code string, name string")
    joined = lookup(counts, ref, "code", "iata_code", ["name"])
    assert joined.where("name = 'one'").count() == 1
    joined.collect()
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_lookup_shuffles_a_large_reference(spark):
    counts = spark.range(100).select(F.col("id").cast("string").alias("code"))
    ref = spark.range(50).select(F.col("id").cast("string").alias("iata_code"), F.lit("n").alias("name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup(counts, ref, "code", "iata_code", ["name"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert joined.where(F.col("name").isNotNull()).count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_count_across_counts_both_endpoints(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), (None, "B")], "o string, d string")
    got = {r.code: r["count"] for r in count_across(df, ["o", "d"], "code").collect()}
    assert got == {"A": 3, "B": 2, None: 1}
    w = spark.createDataFrame([("A", "B", 5), ("A", "C", 0)], "o string, d string, w long")
    got = {r.code: r["count"] for r in count_across(w, ["o", "d"], "code", weight="w").collect()}
    assert got == {"A": 5, "B": 5, "C": 0}


def test_positive_totals_empty_is_null(spark):
    df = spark.createDataFrame([(5, -1), (None, 3), (-2, 0)], "a int, b int")
    row = positive_totals(df, [("sa", "a"), ("sb", "b")], [("ca", "a"), ("cb", "b")]).first()
    assert tuple(row) == (5, 3, 1, 1)
    empty = positive_totals(df.where(F.lit(False)), [("sa", "a")], [("ca", "a")]).first()
    assert tuple(empty) == (None, None)


def test_operators_chain_with_transform(spark):
    df = spark.createDataFrame([("A", "x", 5), ("A", "y", 2), ("B", "x", 7), ("B", "z", 7)], "g string, k string, count long")
    top = df.transform(top_n_per_group, ["g"], "count", 1).transform(top_n, "count", 10, "desc", ["g", "k"])
    assert [tuple(r) for r in top.select("g", "k", "count").collect()] == [("B", "x", 7), ("B", "z", 7), ("A", "x", 5)]
