"""Streaming state jobs: two waves of files, a restart, no row counted twice."""

import datetime as dt

from pyspark.sql import functions as F

from ontime.streaming import flight_stream, read_latest, start_quarantine, start_state
from ontime.streaming.refresh import start_refresh_stream
from ontime.sources.store import SnapshotStore
from ontime.plans.refresh import refresh
from ontime.schemas import FLIGHTS_SCHEMA
from tests.fixtures import flight_row, golden_airlines, golden_airports, golden_flights

MARK = dt.date(2015, 1, 1)


def run_waves(spark, tmp_path, start):
    source = str(tmp_path / "source")
    flights = golden_flights(spark, 16)
    # The second wave repeats rows of the first, which must count once.
    waves = [flights.where(F.col("day") <= 3), flights.where(F.col("day") >= 2)]
    for wave in waves:
        wave.write.mode("append").parquet(source)
        for query in start(flight_stream(spark, source, max_files_per_trigger=1)):
            query.awaitTermination()


def test_airport_traffic_stream_restarts_without_double_counting(spark, tmp_path):
    sink, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    quarantine = str(tmp_path / "late")

    def start(stream):
        return [
            start_state(stream, MARK, "airport_traffic", sink, ckpt),
            start_quarantine(stream, MARK, quarantine, str(tmp_path / "ckpt-late")),
        ]

    run_waves(spark, tmp_path, start)
    latest = read_latest(spark, sink, "origin_airport string, count bigint")
    got = {r.origin_airport: r["count"] for r in latest.frame.collect()}
    # Days 2 to 8 after the 1 January mark; flight 8 is cancelled, flight 10 has a numeric code.
    assert got == {"AAA": 7, "BBB": 7, "CCC": 5, "DDD": 2, "XXX": 1}
    late = spark.read.parquet(quarantine)
    assert late.count() == 4 and late.where(F.col("day") != 1).count() == 0


def test_weekday_and_totals_streams(spark, tmp_path):
    def start(stream):
        return [
            start_state(stream, None, "weekday_on_time", str(tmp_path / "wd"), str(tmp_path / "c1")),
            start_state(stream, None, "delay_totals", str(tmp_path / "dt"), str(tmp_path / "c2")),
        ]

    run_waves(spark, tmp_path, start)
    wd = read_latest(spark, str(tmp_path / "wd"), "day_of_week int, count bigint").frame
    assert sum(r["count"] for r in wd.collect()) == 10
    totals = read_latest(spark, str(tmp_path / "dt"), "total_delay bigint, air_system_delay bigint").frame.first()
    assert (totals.total_delay, totals.air_system_delay) == (100, 30)


def test_a_state_remembers_only_what_it_counts(spark, tmp_path):
    golden_flights(spark, 16).write.parquet(str(tmp_path / "source"))
    stream = flight_stream(spark, str(tmp_path / "source"))
    query = start_state(stream, None, "weekday_on_time", str(tmp_path / "state"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    held = [s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"]]
    assert sum(held) == 10


def test_refresh_stream_folds_each_batch_once(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")

    def start(stream):
        return [start_refresh_stream(spark, stream, golden_airlines(spark), golden_airports(spark), store, ckpt)]

    run_waves(spark, tmp_path, start)
    state = {r.origin_airport: r["count"] for r in store.latest().state("top_airports").collect()}
    assert state == {"AAA": 10, "BBB": 9, "CCC": 6, "DDD": 2, "XXX": 1}
    (progress,) = store.latest().streams().values()

    # A crash after the snapshot but before Spark records the batch: the replay adds nothing.
    commits = sorted((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    start(flight_stream(spark, str(tmp_path / "source"), max_files_per_trigger=1))[0].awaitTermination()
    assert {r.origin_airport: r["count"] for r in store.latest().state("top_airports").collect()} == state

    # A batch refresh of the same flights counts none again and keeps the stream's progress.
    refresh(spark, golden_flights(spark, 16), golden_airlines(spark), golden_airports(spark), store)
    assert {r.origin_airport: r["count"] for r in store.latest().state("top_airports").collect()} == state
    assert list(store.latest().streams().values()) == [progress]

    # A second stream starts again at batch 0, and its new flight counts.
    row = flight_row(year=2030, month=1, day=2, airline="QQ", origin_airport="NEW", destination_airport="AAA",
                     departure_delay=0, arrival_delay=0, cancelled=0)
    spark.createDataFrame([row], FLIGHTS_SCHEMA).write.parquet(str(tmp_path / "other"))
    ckpt = str(tmp_path / "ckpt-other")
    start(flight_stream(spark, str(tmp_path / "other")))[0].awaitTermination()
    counts = {r.origin_airport: r["count"] for r in store.latest().state("top_airports").collect()}
    assert counts == state | {"NEW": 1, "AAA": state["AAA"] + 1}


def test_daily_windows_match_brute_force_when_nothing_is_late(spark, tmp_path):
    from ontime.streaming import read_daily_windows, start_daily_windows

    sink = str(tmp_path / "windows")

    def start(stream):
        return [start_daily_windows(stream, None, sink, str(tmp_path / "ckpt"), watermark="30 days")]

    run_waves(spark, tmp_path, start)
    got = {(r.full_date, r.flown_flights, r.flights) for r in read_daily_windows(spark, sink).collect()}
    # Brute force over the fixture: distinct rows with usable codes, per day.
    rows = {tuple(r) for r in golden_flights(spark, 16).collect()}
    expected = {}
    for r in rows:
        row = dict(zip(golden_flights(spark, 1).columns, r))
        if row["origin_airport"].isdigit():
            continue
        day = dt.date(row["year"], row["month"], row["day"])
        flown, total = expected.get(day, (0, 0))
        expected[day] = (flown + (row["cancelled"] == 0), total + 1)
    assert got == {(d, f, t) for d, (f, t) in expected.items()}


def test_daily_windows_drop_rows_behind_the_watermark(spark, tmp_path):
    from ontime.streaming import flight_stream, read_daily_windows, start_daily_windows

    source, sink, ckpt = str(tmp_path / "source"), str(tmp_path / "windows"), str(tmp_path / "ckpt")
    flights = golden_flights(spark, 16)
    # Days 6 to 8 arrive first; day 1 arrives afterwards, more than two days behind.
    for wave in (flights.where(F.col("day") >= 6), flights.where(F.col("day") == 1)):
        wave.write.mode("append").parquet(source)
        start_daily_windows(flight_stream(spark, source), None, sink, ckpt, watermark="2 days").awaitTermination()
    days = {r.full_date.day for r in read_daily_windows(spark, sink).collect()}
    assert days == {6, 7, 8}


def test_hot_row_repeated_across_batches_counts_once(spark, tmp_path):
    from tests.fixtures import flight_row
    from ontime.schemas import FLIGHTS_SCHEMA

    # One made-up flight sent 300 times, spread over two deliveries, plus one other flight.
    hot = flight_row(year=2020, month=5, day=3, day_of_week=7, airline="QQ", origin_airport="HUB",
                     destination_airport="AAA", departure_delay=0, arrival_delay=0, cancelled=0)
    other = flight_row(year=2020, month=5, day=4, day_of_week=1, airline="QQ", origin_airport="AAA",
                       destination_airport="BBB", departure_delay=0, arrival_delay=0, cancelled=0)
    source, sink = str(tmp_path / "source"), str(tmp_path / "state")
    for rows in ([hot] * 200, [hot] * 100 + [other]):
        spark.createDataFrame(rows, FLIGHTS_SCHEMA).repartition(4).write.mode("append").parquet(source)
        start_state(flight_stream(spark, source), None, "airport_traffic", sink, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.origin_airport: r["count"] for r in read_latest(spark, sink, "origin_airport string, count bigint").frame.collect()}
    assert got == {"HUB": 1, "AAA": 2, "BBB": 1}


def test_daily_windows_keep_their_dates_in_any_time_zone(spark, tmp_path):
    from ontime.streaming import read_daily_windows, start_daily_windows

    golden_flights(spark, 16).write.parquet(str(tmp_path / "source"))
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            sink = str(tmp_path / zone)
            stream = flight_stream(spark, str(tmp_path / "source"))
            start_daily_windows(stream, None, sink, f"{sink}-checkpoint").awaitTermination()
            found.append(sorted(map(tuple, read_daily_windows(spark, sink).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2] and len(found[0]) > 5


def test_a_batch_refresh_between_two_stream_runs_counts_no_flight_twice(spark, tmp_path):
    from tests.test_amend import counted_afresh, states

    source, names = str(tmp_path / "source"), (golden_airlines(spark), golden_airports(spark))
    store, flights = SnapshotStore(spark, str(tmp_path / "store")), golden_flights(spark, 16)
    for wave in (flights.where("day <= 3"), flights.where("day >= 4")):
        wave.write.mode("append").parquet(source)
        start_refresh_stream(spark, flight_stream(spark, source), *names, store, str(tmp_path / "ckpt")).awaitTermination()
        # Counts the days from 4 to 6 January between the waves, and nothing after them.
        refresh(spark, flights, *names, store)
    assert states(store) == counted_afresh(spark, tmp_path / "once", flights)
