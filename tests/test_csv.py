"""Typed CSV scans bind by position and keep blanks; sinks round-trip."""

from ontime.sources.csv import read_csv, read_flights_csv, write_csv


def test_scan_binds_by_position_and_pads(spark, tmp_path):
    path = tmp_path / "in.csv"
    # Made-up lines: renamed headers, a short line, an extra field, odd integers.
    path.write_text("first,second,third\n0005, AB ,7\n-11.0,CD\n3000000000,EF,1,extra\n")
    df = read_csv(spark, str(path), "a int, b string, c int")
    got = [tuple(r) for r in df.collect()]
    assert got == [(5, " AB ", 7), (None, "CD", None), (None, "EF", 1)]


def test_flight_scan_has_31_typed_columns(spark, tmp_path):
    path = tmp_path / "flights.csv"
    # A made-up flight line with a leading-zero flight number and an empty distance.
    line = "2023,1,5,4,AA,0042,N1,AAA,BBB,900,905,5,10,915,60,58,40,,955,5,1000,1003,3,0,0,,,,,,"
    path.write_text("h\n" + line + "\n")
    row = read_flights_csv(spark, str(path)).first()
    assert len(row) == 31
    assert (row.year, row.flight_number, row.departure_delay, row.air_distance) == (2023, "0042", 5, None)


def test_sink_round_trip_keeps_blanks_and_overwrites(spark, tmp_path):
    out = str(tmp_path / "report")
    df = spark.createDataFrame([("  Alpha ", 3), (None, 2), ("Bravo, \"B\"", 1)], "airport string, count bigint")
    write_csv(spark.createDataFrame([("old", 9)], "airport string, count bigint"), out)
    write_csv(df.coalesce(1), out, mode="overwrite")
    back = {tuple(r) for r in read_csv(spark, out, "airport string, count bigint").collect()}
    assert back == {("  Alpha ", 3), (None, 2), ("Bravo, \"B\"", 1)}


def test_parquet_tables_bind_by_position(spark, tmp_path):
    from ontime.sources.tables import bind_by_position

    # Made-up table with other column names, one column short of the declared fields.
    df = spark.createDataFrame([("A1", "Name")], "code string, label string")
    bound = bind_by_position(df, [("iata_code", "string"), ("airline", "string"), ("extra", "int")])
    assert bound.columns == ["iata_code", "airline", "extra"]
    assert tuple(bound.first()) == ("A1", "Name", None)


def test_command_line_refresh_from_csv_sources(spark, tmp_path):
    from ontime.__main__ import main
    from ontime.sources.store import SnapshotStore
    from tests.fixtures import golden_airlines, golden_airports, golden_flights

    source = tmp_path / "delivery"
    write_csv(golden_flights(spark, 13), str(source / "flights.csv"))
    write_csv(golden_airlines(spark), str(source / "airlines.csv"))
    write_csv(golden_airports(spark), str(source / "airports.csv"))
    store = str(tmp_path / "store")
    assert main(["--source", str(source), "--store", store, "--run-date", "2015-02-01"]) == 0
    snap = SnapshotStore(spark, store).latest()
    assert [tuple(r) for r in snap.report("top_airports").collect()][0] == ("Alpha", 7)


def test_a_flight_with_a_line_break_stays_one_row(spark, tmp_path):
    from ontime.schemas import FLIGHTS_SCHEMA
    from ontime.sources.csv import read_flights_csv, write_csv
    from tests.fixtures import flight_row

    flights = spark.createDataFrame([flight_row(year=2015, tail_number="N1\n,\"2", day=3)], FLIGHTS_SCHEMA)
    write_csv(flights, str(tmp_path / "flights"))
    assert read_flights_csv(spark, str(tmp_path / "flights"), multi_line=True).collect() == flights.collect()


def test_large_tables_become_several_files(spark, scratch):
    # Texts with line breaks: each file is read by one task, so no file may grow with the table.
    rows = spark.range(5).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    write_csv(rows, f"{scratch}/t", rows_per_file=2)
    back = read_csv(spark, f"{scratch}/t", "id bigint, text string", multi_line=True)
    assert len(back.inputFiles()) == 3
    assert sorted(map(tuple, back.collect())) == [(i, f"a\n{i}") for i in range(5)]
