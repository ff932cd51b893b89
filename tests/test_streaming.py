"""Streaming jobs resume after a stop without losing or repeating a file; files are made up here."""

from __future__ import annotations

import json
import os
import tempfile

from tablestats.schema import FLIGHT_FIELDS, ontime_schema
from tablestats.streaming import landed, records


def _line(origin, arr, dow=3, dist=1000):
    vals = {n: "1" for n in FLIGHT_FIELDS}
    vals.update({"UniqueCarrier": "DL", "TailNum": "NA", "Origin": origin, "Dest": "PHL",
                 "CancellationCode": "NA", "ArrDelay": str(arr), "DayOfWeek": str(dow),
                 "Distance": str(dist)})
    return ",".join(vals[n] for n in FLIGHT_FIELDS)


def _land(root, name, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(v + "\n" for v in lines))
    os.utime(path, (mtime, mtime))


def test_ingest_and_counts_resume(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    out_ingest = tempfile.mkdtemp(prefix="run-ingest-")
    out_counts = tempfile.mkdtemp(prefix="run-counts-")
    header = ",".join(FLIGHT_FIELDS)
    _land(landing, "y1987/a.csv", [header, _line("SFO", 5), "bad,line", _line("ATL", 7)], 1000)
    _land(landing, "y1987/b.csv", [_line("SFO", 1), ""], 2000)
    landed.ingest_stream(spark, landing, out_ingest, files_per_trigger=1)
    landed.origin_counts_stream(spark, landing, out_counts, files_per_trigger=1)
    assert landed.ingested_flights(spark, out_ingest).count() == 3
    _land(landing, "y1988/c.csv", [_line("SFO", 2), header, _line("sfo", 3)], 3000)
    landed.ingest_stream(spark, landing, out_ingest, files_per_trigger=1)
    landed.origin_counts_stream(spark, landing, out_counts, files_per_trigger=1)
    landed.ingest_stream(spark, landing, out_ingest, files_per_trigger=1)
    flights = landed.ingested_flights(spark, out_ingest)
    assert sorted(r.ArrDelay for r in flights.collect()) == [1, 2, 3, 5, 7]
    quarantine = {(r.file_name, r.line_no, r.reason)
                  for r in landed.ingested_quarantine(spark, out_ingest).collect()}
    assert quarantine == {("y1987/a.csv", 3, "field_count"), ("y1987/b.csv", 2, "blank")}
    counts = {r.Origin: r.n for r in landed.current_origin_counts(spark, out_counts).collect()}
    assert counts == {"SFO": 3, "ATL": 1, "sfo": 1}


def test_refit_after_each_file_of_a_batch(spark):
    """One batch takes all files, and each is still followed by its own refit, also after a restart."""
    landing, out = tempfile.mkdtemp(prefix="run-landing-"), tempfile.mkdtemp(prefix="run-refit-")
    # Made-up flights: the delay is 10 minutes and 2 for every day after Monday.
    week = [_line("SFO", 10 + 2 * (d - 1) + x, d, 1000 * x) for d in range(1, 8) for x in (1, 2)]
    _land(landing, "a.csv", week[:5], 1000)
    _land(landing, "b.csv", week[5:], 2000)
    _land(landing, "c.csv", ["bad,line"], 3000)
    landed.ols_refit_stream(spark, landing, out)
    fits = landed.refits(spark, out).where("term = 'x7'")
    assert [(r.files, r.file_name, r.n, r.estimate is None) for r in fits.orderBy("files").collect()] == [
        (1, "a.csv", 5, True), (2, "b.csv", 14, False), (3, "c.csv", 14, False)]
    assert {r.batch for r in fits.collect()} == {0}
    _land(landing, "d.csv", [_line("SFO", 25, 7, 3000)], 4000)
    landed.ols_refit_stream(spark, landing, out)
    assert landed.refits(spark, out).where("files = 4").first().n == 15
    assert {r.term: round(r.estimate, 6) for r in landed.current_fit(spark, out).collect()} == {
        "x0": 10, "x1": 1, "x2": 2, "x3": 4, "x4": 6, "x5": 8, "x6": 10, "x7": 12}


def _state_store(out):
    """The kind of state that a stream's checkpoint was begun with."""
    with open(f"{out}/checkpoint/offsets/0") as f:
        return json.loads(f.read().splitlines()[1])["conf"]["spark.sql.streaming.stateStore.providerClass"]


def test_seen_rows_are_remembered_on_disk(spark):
    """Fingerprints of all distinct rows outgrow the memory, and a repeat is dropped after a restart, too."""
    source, out = tempfile.mkdtemp(prefix="run-records-"), tempfile.mkdtemp(prefix="run-dedup-")
    row = {f.name: None for f in ontime_schema()}
    first, second = ({**row, "Year": 1990, "FlightNum": n} for n in (1, 2))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for rows in ([first, first], [first, second, row]):
        spark.createDataFrame(rows, ontime_schema()).write.mode("append").parquet(source)
        records.dedup_stream(spark, source, out)
    assert sorted(str(r.FlightNum) for r in records.deduplicated_records(spark, out).collect()) == ["1", "2", "None"]
    assert _state_store(out).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_delay_counters_are_kept_on_disk(spark):
    """There may be nearly as many counters as delays; medians stay exact after a restart."""
    landing, out = tempfile.mkdtemp(prefix="run-landing-"), tempfile.mkdtemp(prefix="run-medians-")
    _land(landing, "a.csv", [_line("SFO", 5), _line("SFO", 9)], 1000)
    landed.route_histogram_stream(spark, landing, out)
    _land(landing, "b.csv", [_line("SFO", 9), _line("SFO", "NA"), _line("ATL", "NA")], 2000)
    landed.route_histogram_stream(spark, landing, out)
    medians = {r.route_key: (r.median_arr, r.median_dep) for r in landed.current_route_medians(spark, out).collect()}
    assert medians == {"DL-1-SFO-PHL": (9, 1), "DL-1-ATL-PHL": (None, 1)}
    assert _state_store(out).endswith("RocksDBStateStoreProvider")
