"""Mark and states taken over from text files. All lines are made up for the test."""

import datetime as dt

import pytest

from ontime.plans.refresh import refresh
from ontime.sources.store import SnapshotStore, TextTables, import_state
from tests.fixtures import golden_airlines, golden_airports, golden_flights

FILES = {
    "aggoutput/top_airports": ["code,n\nAAA,5000000000\n\"\",1\n,2\n", "code,n\n AAA ,3\nAAA,4\n\"A\nB\",6\n"],
    "aggoutput/top_airlines": ["airline,count\nAA,7\n"],
    "aggoutput/top_destination_airport": ["o,d,count\nAAA,,1\nAAA,\"\",2\nAAA,BBB,3\n"],
    "aggoutput/topAirCarry": ["o,a,count\n"],
    "aggoutput/top_DayOfWeek": ["d,count\n1,10\n7,20\n1,1\n"],
    "aggoutput/flights_count": ["a,b,c,d,e,f,g,h,i,j,k\n1,2,3,4,5,6,7,8,9,10,\n"],
    "collectingDate": ["l,r\n2014-01-01,2015-01-02\n"],
}


@pytest.fixture()
def old_store(tmp_path):
    for name, files in FILES.items():
        folder = tmp_path / "old" / name
        folder.mkdir(parents=True)
        for number, text in enumerate(files):
            (folder / f"part-{number}.csv").write_text(text)
        (folder / "_SUCCESS").touch()
    return tmp_path / "old"


def rows(table):
    return {tuple(r)[:-1]: tuple(r)[-1] for r in table.collect()}


def test_states_keep_their_values(spark, old_store):
    tables = TextTables(spark, str(old_store))
    assert (tables.left_bound_date, tables.mark) == (dt.date(2014, 1, 1), dt.date(2015, 1, 2))
    assert rows(tables.state("top_airports")) == {
        ("AAA",): 5000000004, ("",): 1, (None,): 2, (" AAA ",): 3, ("A\nB",): 6,
    }
    assert rows(tables.state("top_destination_airport")) == {("AAA", None): 1, ("AAA", ""): 2, ("AAA", "BBB"): 3}
    assert rows(tables.state("top_DayOfWeek")) == {(1,): 11, (7,): 20}
    assert rows(tables.state("topAirCarry")) == {}
    assert tuple(tables.state("flights_count").first()) == (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None)


def test_refresh_goes_on_from_them(spark, old_store, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "new"))
    import_state(spark, TextTables(spark, str(old_store)), store)
    refresh(spark, golden_flights(spark, 16), golden_airlines(spark), golden_airports(spark), store)
    # Flights of 3 to 6 January on top of the old counts; the earlier ones are late.
    assert rows(store.latest().state("top_airports"))[("AAA",)] == 5000000004 + 4
    assert rows(store.latest().state("top_airlines"))[("AA",)] == 7 + 2


def test_an_incomplete_mark_means_an_empty_store(spark, old_store, tmp_path):
    (old_store / "collectingDate" / "_SUCCESS").unlink()
    tables, store = TextTables(spark, str(old_store)), SnapshotStore(spark, str(tmp_path / "new"))
    assert tables.mark is None and import_state(spark, tables, store) is None and store.latest() is None


def test_a_line_that_does_not_fit_is_not_lost_unseen(spark, old_store):
    (old_store / "aggoutput" / "top_airlines" / "part-1.csv").write_text("airline,count\nBB,many\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        TextTables(spark, str(old_store)).state("top_airlines").collect()
