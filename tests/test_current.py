"""The current flight table and merges into it. All small tables of flights here are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tablestats.plans import current, files
from tablestats.schema import FLIGHT_FIELDS, FLIGHT_KEY, ontime_schema
from tablestats.sources.paths import scratch_path
from tablestats.sources.upsert import merge_latest, store_latest
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [(current.current_flight_table, current.CURRENT_FLIGHT_TABLE_SQL),
                                       (current.merge_new_deliveries, current.MERGE_NEW_DELIVERIES_SQL)], ids=["table", "merge"])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


def flights(spark, rows):
    """Flights from (year, flight number, delay, load day), all else equal."""
    def row(year, number, delay, day):
        values = {"Year": year, "Month": 1, "DayOfMonth": 1, "UniqueCarrier": "DL", "FlightNum": number, "Origin": "SFO", "Dest": "PHL", "CRSDepTime": 900, "ArrDelay": delay}
        return (*(values.get(f) for f in FLIGHT_FIELDS), "f.csv", datetime(2009, 1, day))
    return spark.createDataFrame([row(*r) for r in rows], ontime_schema())


def stored_files(path):
    """Names and times of all data files below a local path."""
    return {(folder, name, os.stat(os.path.join(folder, name)).st_mtime_ns) for folder, _, names in os.walk(urlparse(path).path) for name in names if name.endswith(".parquet")}


def contents(spark, path):
    table = spark.read.schema(ontime_schema()).parquet(path)
    return sorted((r.Year, r.FlightNum, r.ArrDelay, r.loaded_at.day) for r in table.collect())


def test_merge_replaces_only_years_that_change(spark):
    path = scratch_path(spark, "merge-test")
    first = [(2001, 1, 5, 1), (2001, 1, 5, 1), (2001, 1, 9, 2), (2002, 1, 5, 3), (2003, 1, 5, 3), (2003, 2, 7, 3)]
    new = [(2001, 1, 1, 1),                      # older than what is stored
           (2002, 1, 5, 3),                      # already stored
           (2003, 1, 6, 4), (2003, 1, 8, 4),     # two corrections loaded at once
           (2003, 2, 8, 3),                      # differs from the stored row, loaded at the same time
           (2004, 1, 0, 4)]                      # a new year
    store_latest(flights(spark, first), path, FLIGHT_KEY, "loaded_at", "Year")
    before = stored_files(path)
    report = merge_latest(spark, path, flights(spark, new), FLIGHT_KEY, "loaded_at", "Year")
    assert sorted(map(tuple, report.collect())) == [
        (2001, 1, 1, 0, 0, False), (2002, 1, 1, 0, 0, False), (2003, 2, 4, 1, 3, True), (2004, 0, 1, 0, 1, True)]
    after = stored_files(path)
    old_years = lambda found: {f for f in found if "Year=2001" in f[0] or "Year=2002" in f[0]}
    assert old_years(before) == old_years(after) and len(old_years(after)) == 2
    assert contents(spark, path) == [(2001, 1, 9, 2), (2002, 1, 5, 3), (2003, 1, 6, 4), (2003, 1, 8, 4), (2003, 2, 7, 3), (2003, 2, 8, 3), (2004, 1, 0, 4)]

    again = merge_latest(spark, path, flights(spark, new), FLIGHT_KEY, "loaded_at", "Year")
    assert not any(r.rewritten for r in again.collect())
    assert stored_files(path) == after


def test_merge_into_and_of_nothing(spark):
    path = scratch_path(spark, "merge-test")
    none = flights(spark, [])
    store_latest(none, path, FLIGHT_KEY, "loaded_at", "Year")
    assert merge_latest(spark, path, none, FLIGHT_KEY, "loaded_at", "Year").collect() == []
    report = merge_latest(spark, path, flights(spark, [(2001, 1, 5, 1)]), FLIGHT_KEY, "loaded_at", "Year")
    assert [tuple(r) for r in report.collect()] == [(2001, 0, 1, 0, 1, True)]
    with pytest.raises(ValueError, match="part of the key"):
        merge_latest(spark, path, none, FLIGHT_KEY, "loaded_at", "DayOfWeek")


def test_current_table_refuses_an_existing_path(spark, sf_dir):
    path = scratch_path(spark, "current-test")
    assert current.current_flight_table(spark, sf_dir, path).count() > 0
    with pytest.raises(AnalysisException, match="already exists"):
        current.current_flight_table(spark, sf_dir, path)


def test_yearly_table_without_rows(spark, tmp_path):
    flights(spark, []).write.parquet(str(tmp_path / "ontime.parquet"))
    assert files.write_parquet_by_year(spark, str(tmp_path)).collect() == []
