"""The table of current flights: latest versions, cleaned and named, and kept up to date as deliveries come in."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.keys import clean_code
from tablestats.operators.summaries import latest_versions
from tablestats.plans.files import read_back
from tablestats.plans.tables import airports, carriers, ontime
from tablestats.schema import FLIGHT_FIELDS, FLIGHT_KEY
from tablestats.sources.parquet import write_parquet
from tablestats.sources.paths import scratch_path
from tablestats.sources.upsert import merge_latest, store_latest

#: Deliveries loaded from this time on are merged into the table made of those before it.
CUTOFF = datetime(2009, 1, 1, tzinfo=timezone.utc)


def current_flight_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the latest version of each flight with clean airport codes and the names of its airports and carrier.

    Codes lose surrounding spaces and small letters before versions are compared, so that corrections
    meet the flight they correct. A code without a name stays, with a null name. An
    existing `out_dir` is an error. Returns the stored table.
    """
    path = out_dir or scratch_path(spark, "current-flights")
    codes = {c: clean_code(c) for c in ("Origin", "Dest")}
    flights = latest_versions(ontime(spark, data_dir).withColumns(codes).select(*FLIGHT_FIELDS, "loaded_at"), FLIGHT_KEY, "loaded_at")

    def names(table: DataFrame, code: str, name: str, of: str, out: str) -> tuple[DataFrame, Column]:
        named = table.select(F.col(code).alias(f"_{out}"), F.col(name).alias(out))
        return named, F.col(of) == F.col(f"_{out}")

    places = airports(spark, data_dir)
    for lookup, same in (names(carriers(spark, data_dir), "code", "description", "UniqueCarrier", "carrier_name"),
                         names(places, "iata", "airport", "Origin", "origin_name"), names(places, "iata", "airport", "Dest", "dest_name")):
        flights = flights.join(lookup, same, "left")
    columns = [*FLIGHT_FIELDS, "carrier_name", "origin_name", "dest_name"]
    table = flights.select(*columns)
    write_parquet(table, path)
    return read_back(spark, path, table.schema)


_CLEAN_SQL = "translate(trim({0}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS {0}"
CURRENT_FLIGHT_TABLE_SQL = (
    f"WITH c AS (SELECT * REPLACE ({_CLEAN_SQL.format('Origin')}, {_CLEAN_SQL.format('Dest')}) FROM ontime), "
    f"v AS (SELECT *, max(loaded_at) OVER (PARTITION BY {', '.join(FLIGHT_KEY)}) AS latest FROM c) "
    f"SELECT DISTINCT {', '.join('v.' + f for f in FLIGHT_FIELDS)}, k.description AS carrier_name, "
    "o.airport AS origin_name, d.airport AS dest_name FROM v LEFT JOIN carriers k ON k.code = v.UniqueCarrier "
    "LEFT JOIN airports o ON o.iata = v.Origin LEFT JOIN airports d ON d.iata = v.Dest WHERE v.loaded_at = v.latest")


def merge_new_deliveries(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Store the flights loaded before `cutoff` by year, merge in the later deliveries, and report per year what changed."""
    path = out_dir or scratch_path(spark, "flights-by-year")
    rows = ontime(spark, data_dir)
    early = F.coalesce(F.col("loaded_at") < F.lit(cutoff), F.lit(False))
    store_latest(rows.where(early), path, FLIGHT_KEY, "loaded_at", "Year")
    return merge_latest(spark, path, rows.where(~early), FLIGHT_KEY, "loaded_at", "Year")


_LATEST_SQL = (f"SELECT DISTINCT * EXCLUDE (latest) FROM (SELECT *, max(loaded_at) OVER (PARTITION BY {', '.join(FLIGHT_KEY)}) AS latest "
               "FROM ontime{0}) WHERE loaded_at = latest")
MERGE_NEW_DELIVERIES_SQL = (
    f"WITH b AS ({_LATEST_SQL.format(' WHERE loaded_at < TIMESTAMPTZ ' + repr('2009-01-01 00:00:00+00'))}), a AS ({_LATEST_SQL.format('')}), "
    "removed AS (SELECT Year, count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a) GROUP BY Year), "
    "added AS (SELECT Year, count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b) GROUP BY Year) "
    "SELECT y.Year, (SELECT count(*) FROM b WHERE b.Year = y.Year) AS rows_before, (SELECT count(*) FROM a WHERE a.Year = y.Year) AS rows_after, "
    "coalesce(removed.n, 0) AS removed, coalesce(added.n, 0) AS added, coalesce(removed.n, 0) + coalesce(added.n, 0) > 0 AS rewritten "
    "FROM (SELECT DISTINCT Year FROM ontime) y LEFT JOIN removed USING (Year) LEFT JOIN added USING (Year)")
