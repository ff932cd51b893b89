"""Analyses of the typed flight table: counts, delay totals, medians and quality reports.

Each `*_SQL` constant states the same result in portable SQL over a view named
`ontime` (and `airports`, `carriers` where used); the tests run it on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestats.functions.design import screen_condition
from tablestats.functions.keys import route_key
from tablestats.operators import clean, custom, summaries
from tablestats.plans.tables import airports, carriers, ontime
from tablestats.schema import FLIGHT_KEY, ONTIME_COLUMNS
from tablestats.sources.views import register_view, run_sql

SFO = "SFO"
# Columns of the SQL subset of flights leaving one airport.
SUBSET_COLUMNS = ("Year", "Month", "DayOfWeek", "CRSDepTime", "DepDelay", "ArrDelay", "Dest")
SUBSET_QUERY = (
    "SELECT Year, Month, DayOfWeek, CRSDepTime, DepDelay, ArrDelay, Dest "
    "FROM records WHERE Origin = :origin"
)
# The screen of the delay regression, as SQL.
SCREENED_SQL = ("ArrDelay IS NOT NULL AND Distance IS NOT NULL AND DayOfWeek IS NOT NULL "
                "AND ArrDelay > -30 AND ArrDelay < 720")
ROUTE_KEY_SQL = ("concat_ws('-', coalesce(UniqueCarrier, 'NA'), coalesce(CAST(Month AS VARCHAR), 'NA'), "
                 "coalesce(Origin, 'NA'), coalesce(Dest, 'NA'))")


def flights_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin airport, the code taken as stored."""
    return summaries.count_by(ontime(spark, data_dir), ["Origin"], "n")


FLIGHTS_BY_ORIGIN_SQL = "SELECT Origin, count(*) AS n FROM ontime GROUP BY Origin"


def departure_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: flights, and total, count and mean of the recorded departure delays."""
    out = summaries.sum_count_by(ontime(spark, data_dir), ["Origin"], "DepDelay", rows="flights")
    return out.select("Origin", "flights", "total", "n", "mean")


DEPARTURE_DELAY_BY_ORIGIN_SQL = """
SELECT Origin, count(*) AS flights, CAST(sum(DepDelay) AS BIGINT) AS total,
       count(DepDelay) AS n, sum(DepDelay) / count(DepDelay) AS mean
FROM ontime GROUP BY Origin
"""


def delay_profile_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: flights, departure delay total, count and mean, exact median delays."""
    df = ontime(spark, data_dir)
    out = df.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("DepDelay").alias("dep_n"),
        F.sum("DepDelay").alias("dep_total"),
        F.median("DepDelay").alias("median_dep"),
        F.median("ArrDelay").alias("median_arr"),
    )
    return out.select("Origin", "flights", "dep_n", "dep_total",
                      F.try_divide("dep_total", "dep_n").cast("double").alias("dep_mean"),
                      "median_dep", "median_arr")


DELAY_PROFILE_BY_ORIGIN_SQL = """
SELECT Origin, count(*) AS flights, count(DepDelay) AS dep_n,
       CAST(sum(DepDelay) AS BIGINT) AS dep_total, sum(DepDelay) / count(DepDelay) AS dep_mean,
       median(DepDelay) AS median_dep, median(ArrDelay) AS median_arr
FROM ontime GROUP BY Origin
"""


def median_delays_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median arrival and departure delay per carrier-month-origin-destination label."""
    df = ontime(spark, data_dir).select(route_key().alias("route_key"), "ArrDelay", "DepDelay")
    return summaries.median_by(df, ["route_key"], {"median_arr": "ArrDelay", "median_dep": "DepDelay"})


MEDIAN_DELAYS_BY_ROUTE_SQL = f"""
SELECT {ROUTE_KEY_SQL} AS route_key, median(ArrDelay) AS median_arr, median(DepDelay) AS median_dep
FROM ontime GROUP BY 1
"""


def route_key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its carrier-month-origin-destination label."""
    return ontime(spark, data_dir).select("UniqueCarrier", "Month", "Origin", "Dest",
                                          route_key().alias("route_key"))


ROUTE_KEY_LABELS_SQL = f"SELECT UniqueCarrier, Month, Origin, Dest, {ROUTE_KEY_SQL} AS route_key FROM ontime"


def preview_origin_counts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n per-origin counts in code-point order of the origin, nulls first."""
    counts = flights_by_origin(spark, data_dir)
    return summaries.preview(counts, n, [F.col("Origin").asc_nulls_first()])


PREVIEW_ORIGIN_COUNTS_SQL = """
SELECT Origin, count(*) AS n FROM ontime GROUP BY Origin
ORDER BY Origin ASC NULLS FIRST LIMIT 5
"""


def count_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass: all flights, flights the delay regression can use, flights leaving SFO."""
    return summaries.count_rows(ontime(spark, data_dir), "n_rows",
                                n_screened=screen_condition(),
                                n_sfo=F.col("Origin") == F.lit(SFO))


COUNT_ROWS_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {SCREENED_SQL}) AS n_screened,
       count(*) FILTER (WHERE Origin = 'SFO') AS n_sfo
FROM ontime
"""


def sfo_count_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights leaving SFO counted by exact equality and by substring match."""
    origin = F.col("Origin")
    return ontime(spark, data_dir).agg(F.count_if(origin == F.lit(SFO)).alias("n_equal"),
                                       F.count_if(origin.contains(SFO)).alias("n_contains"))


SFO_COUNT_TWO_WAYS_SQL = """
SELECT count(*) FILTER (WHERE Origin = 'SFO') AS n_equal,
       count(*) FILTER (WHERE contains(Origin, 'SFO')) AS n_contains
FROM ontime
"""


def filter_origin_contains(spark: SparkSession, data_dir: str, text: str = SFO) -> DataFrame:
    """Whole rows whose origin contains the text (case-sensitive, untrimmed)."""
    return clean.filter_contains(ontime(spark, data_dir), "Origin", text)


FILTER_ORIGIN_CONTAINS_SQL = "SELECT * FROM ontime WHERE contains(Origin, 'SFO')"


def sfo_sql_subset(spark: SparkSession, data_dir: str, origin: str = SFO) -> DataFrame:
    """Register the flights as the view `records` and select seven columns of one origin by SQL."""
    register_view(ontime(spark, data_dir), "records")
    return run_sql(spark, SUBSET_QUERY, {"origin": origin})


SFO_SQL_SUBSET_SQL = ("SELECT Year, Month, DayOfWeek, CRSDepTime, DepDelay, ArrDelay, Dest "
                      "FROM ontime WHERE Origin = 'SFO'")


def sfo_subset_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any n rows of the SQL subset of flights leaving SFO."""
    return summaries.preview(sfo_sql_subset(spark, data_dir), n)


def fill_delays_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing delays set to 0, with a 0/1 flag per delay for a recorded value."""
    return clean.fill_with_flags(ontime(spark, data_dir), ["ArrDelay", "DepDelay"])


FILL_DELAYS_WITH_FLAGS_SQL = """
SELECT coalesce(ArrDelay, 0) AS ArrDelay, coalesce(DepDelay, 0) AS DepDelay,
       CAST(ArrDelay IS NOT NULL AS INTEGER) AS ArrDelay_ok,
       CAST(DepDelay IS NOT NULL AS INTEGER) AS DepDelay_ok
FROM ontime
"""


def screen_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete cases the delay regression uses, with strict delay bounds."""
    return clean.screen(ontime(spark, data_dir), columns=["ArrDelay", "Distance", "DayOfWeek"])


SCREEN_MODEL_ROWS_SQL = f"SELECT ArrDelay, Distance, DayOfWeek FROM ontime WHERE {SCREENED_SQL}"

# Reasons the regression screen drops a row, in the order they are tested.
SCREEN_REASONS = ("arr_delay_missing", "distance_missing", "weekday_missing",
                  "arr_delay_out_of_range", "kept")


def screen_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per screening outcome: the first reason a row is dropped, or `kept`."""
    arr = F.col("ArrDelay")
    reason = clean.first_reason([
        ("arr_delay_missing", arr.isNull()),
        ("distance_missing", F.col("Distance").isNull()),
        ("weekday_missing", F.col("DayOfWeek").isNull()),
        ("arr_delay_out_of_range", (arr <= -30) | (arr >= 720)),
    ], "kept")
    return summaries.case_counts(ontime(spark, data_dir), reason, SCREEN_REASONS)


SCREEN_DROP_REASONS_SQL = """
WITH r AS (
  SELECT CASE WHEN ArrDelay IS NULL THEN 'arr_delay_missing'
              WHEN Distance IS NULL THEN 'distance_missing'
              WHEN DayOfWeek IS NULL THEN 'weekday_missing'
              WHEN ArrDelay <= -30 OR ArrDelay >= 720 THEN 'arr_delay_out_of_range'
              ELSE 'kept' END AS reason
  FROM ontime
), names(reason) AS (
  VALUES ('arr_delay_missing'), ('distance_missing'), ('weekday_missing'),
         ('arr_delay_out_of_range'), ('kept')
)
SELECT names.reason, count(r.reason) AS rows
FROM names LEFT JOIN r ON names.reason = r.reason GROUP BY names.reason
"""


def carrier_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month: flights, cancellations, diversions, exact median arrival delay."""
    return ontime(spark, data_dir).groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.median("ArrDelay").alias("median_arr"),
    )


CARRIER_MONTH_REPORT_SQL = """
SELECT UniqueCarrier, Year, Month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted, median(ArrDelay) AS median_arr
FROM ontime GROUP BY UniqueCarrier, Year, Month
"""


def flights_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin-destination pair with the mean recorded distance."""
    return ontime(spark, data_dir).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("Distance").alias("distance_mean"))


FLIGHTS_BY_ROUTE_SQL = """
SELECT Origin, Dest, count(*) AS flights, avg(Distance) AS distance_mean
FROM ontime GROUP BY Origin, Dest
"""


def flights_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and cancellations per calendar month."""
    return ontime(spark, data_dir).groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"))


FLIGHTS_BY_YEAR_MONTH_SQL = """
SELECT Year, Month, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled
FROM ontime GROUP BY Year, Month
"""


def cancellation_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code, codes kept as text."""
    cancelled = ontime(spark, data_dir).where(F.col("Cancelled") == 1)
    return summaries.count_by(cancelled, ["UniqueCarrier", "CancellationCode"], "flights")


CANCELLATION_BY_CODE_SQL = """
SELECT UniqueCarrier, CancellationCode, count(*) AS flights
FROM ontime WHERE Cancelled = 1 GROUP BY UniqueCarrier, CancellationCode
"""


def top_routes_by_flights(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest origin-destination routes, every route tied at the cut kept."""
    counts = summaries.count_by(ontime(spark, data_dir), ["Origin", "Dest"], "flights")
    return summaries.top_with_ties(counts, k, F.col("flights").desc(), "rank")


TOP_ROUTES_BY_FLIGHTS_SQL = """
WITH c AS (SELECT Origin, Dest, count(*) AS flights FROM ontime GROUP BY Origin, Dest),
r AS (SELECT *, CAST(rank() OVER (ORDER BY flights DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

# Delay-cause columns and the names of their totals.
CAUSE_TOTALS = (("CarrierDelay", "carrier_delay"), ("WeatherDelay", "weather_delay"),
                ("NASDelay", "nas_delay"), ("SecurityDelay", "security_delay"),
                ("LateAircraftDelay", "late_aircraft_delay"))


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of each delay cause per carrier and year, where causes are recorded."""
    rows = ontime(spark, data_dir).where(F.col("CarrierDelay").isNotNull())
    return rows.groupBy("UniqueCarrier", "Year").agg(
        F.count(F.lit(1)).alias("rows_with_causes"),
        *[F.sum(c).alias(name) for c, name in CAUSE_TOTALS])


DELAY_CAUSE_TOTALS_SQL = "SELECT UniqueCarrier, Year, count(*) AS rows_with_causes, " + ", ".join(
    f"CAST(sum({c}) AS BIGINT) AS {name}" for c, name in CAUSE_TOTALS
) + " FROM ontime WHERE CarrierDelay IS NOT NULL GROUP BY UniqueCarrier, Year"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the typed table, with the row count."""
    return summaries.missing_profile(ontime(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) AS rows FROM ontime" for c in ONTIME_COLUMNS)


def duplicate_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: rows, distinct rows and exact repeats, the trace of a double load."""
    return summaries.repeated_rows_by(ontime(spark, data_dir), "source_file")


DUPLICATE_ROWS_BY_FILE_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM ontime GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY source_file
"""


def latest_flight_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded version of each flight; exact repeats collapse to one row."""
    return summaries.latest_versions(ontime(spark, data_dir), FLIGHT_KEY, "loaded_at")


LATEST_FLIGHT_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM ontime),
m AS (SELECT Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime,
             max(loaded_at) AS latest FROM d
      GROUP BY Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime)
SELECT d.* FROM d JOIN m
  ON d.Year IS NOT DISTINCT FROM m.Year AND d.Month IS NOT DISTINCT FROM m.Month
 AND d.DayOfMonth IS NOT DISTINCT FROM m.DayOfMonth
 AND d.UniqueCarrier IS NOT DISTINCT FROM m.UniqueCarrier
 AND d.FlightNum IS NOT DISTINCT FROM m.FlightNum AND d.Origin IS NOT DISTINCT FROM m.Origin
 AND d.Dest IS NOT DISTINCT FROM m.Dest AND d.CRSDepTime IS NOT DISTINCT FROM m.CRSDepTime
 AND d.loaded_at = m.latest
"""


def correction_delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delays of corrected flights changed from the first to the latest delivery.

    A flight counts as corrected when a file under `corrections/` brought it after
    its first delivery. Where rows of one delivery differ, the smallest delay counts.
    Rows of a delivery are combined before they are moved.
    """
    deliveries = (ontime(spark, data_dir).where(F.col("loaded_at").isNotNull()).groupBy(*FLIGHT_KEY, "loaded_at")
                  .agg(F.min("ArrDelay").alias("arr"), F.min("DepDelay").alias("dep"),
                       F.max(F.when(F.col("source_file").startswith("corrections/"), F.col("loaded_at"))).alias("corrected")))
    delays = F.struct("arr", "dep")
    changed = (deliveries.groupBy(*FLIGHT_KEY)
               .agg(F.min_by(delays, "loaded_at").alias("first"), F.max_by(delays, "loaded_at").alias("latest"),
                    F.min("loaded_at").alias("first_at"), F.max("corrected").alias("corrected"))
               .where(F.col("corrected") > F.col("first_at")))
    out = []
    for kind in ("arr", "dep"):
        first, latest = F.col(f"first.{kind}"), F.col(f"latest.{kind}")
        out += [first.alias(f"first_{kind}"), latest.alias(f"latest_{kind}"),
                (latest.cast("long") - first).alias(f"{kind}_change")]
    return changed.select(*FLIGHT_KEY, *out)


CORRECTION_DELAY_CHANGES_SQL = """
WITH d AS (SELECT *, min(loaded_at) OVER flight AS first_at, max(loaded_at) OVER flight AS latest_at FROM ontime
           WINDOW flight AS (PARTITION BY Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime)),
c AS (SELECT Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime,
             min(ArrDelay) FILTER (WHERE loaded_at = first_at) AS first_arr,
             min(ArrDelay) FILTER (WHERE loaded_at = latest_at) AS latest_arr,
             min(DepDelay) FILTER (WHERE loaded_at = first_at) AS first_dep,
             min(DepDelay) FILTER (WHERE loaded_at = latest_at) AS latest_dep
      FROM d GROUP BY Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
      HAVING bool_or(starts_with(source_file, 'corrections/') AND loaded_at > first_at))
SELECT Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime,
       first_arr, latest_arr, CAST(latest_arr AS BIGINT) - first_arr AS arr_change,
       first_dep, latest_dep, CAST(latest_dep AS BIGINT) - first_dep AS dep_change FROM c
"""


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and carrier codes missing from the lookups, with the flights using each."""
    ap = airports(spark, data_dir).select("iata")
    known = (ap.select(F.lit("origin").alias("kind"), F.col("iata").alias("code"))
             .unionByName(ap.select(F.lit("dest").alias("kind"), F.col("iata").alias("code")))
             .unionByName(carriers(spark, data_dir).select(F.lit("carrier").alias("kind"),
                                                           F.col("code"))))
    return summaries.unknown_codes(ontime(spark, data_dir),
                                   {"origin": "Origin", "dest": "Dest", "carrier": "UniqueCarrier"},
                                   known)


UNKNOWN_CODE_REPORT_SQL = """
SELECT 'origin' AS kind, Origin AS code, count(*) AS flights FROM ontime
WHERE Origin IS NULL OR Origin NOT IN (SELECT iata FROM airports) GROUP BY Origin
UNION ALL
SELECT 'dest', Dest, count(*) FROM ontime
WHERE Dest IS NULL OR Dest NOT IN (SELECT iata FROM airports) GROUP BY Dest
UNION ALL
SELECT 'carrier', UniqueCarrier, count(*) FROM ontime
WHERE UniqueCarrier IS NULL OR UniqueCarrier NOT IN (SELECT code FROM carriers) GROUP BY UniqueCarrier
"""


def approx_route_medians(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median delays per route label, rank error at most 1 / accuracy."""
    df = ontime(spark, data_dir).select(route_key().alias("route_key"), "ArrDelay", "DepDelay")
    return summaries.approx_median_by(df, ["route_key"],
                                      {"median_arr": "ArrDelay", "median_dep": "DepDelay"}, accuracy)


# Deciles reported by the approximate quantile summary.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of arrival delay per carrier, one sketch per carrier."""
    return summaries.approx_quantiles_by(ontime(spark, data_dir), ["UniqueCarrier"], "ArrDelay",
                                         DECILES, out="arr_delay", q_col="q", accuracy=accuracy)


def approx_distinct_tails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers flown per carrier."""
    return summaries.approx_distinct_by(ontime(spark, data_dir), ["UniqueCarrier"], "TailNum",
                                        "tails", rsd)


def heavy_hitter_origins(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Origins carrying at least `share` of all flights, with their flight counts."""
    return summaries.heavy_hitters(ontime(spark, data_dir), "Origin", share, "flights")


HEAVY_HITTER_ORIGINS_SQL = """
SELECT Origin, count(*) AS flights FROM ontime GROUP BY Origin
HAVING count(*) >= 0.02 * (SELECT count(*) FROM ontime)
"""


def scaled_distance_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance scaled to thousands of miles through the per-row function extension point."""
    return custom.map_rows(ontime(spark, data_dir), lambda d: d / 1000.0, ["Distance"], "scaled",
                           "double", keep=["Distance"])


SCALED_DISTANCE_UDF_SQL = "SELECT Distance, Distance / 1000.0 AS scaled FROM ontime"


def _add(a, b):
    return a + b


def reduce_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delays folded per origin with addition, through the fold extension point."""
    return custom.reduce_rows(ontime(spark, data_dir), ["Origin"], "DepDelay", _add, "total")


REDUCE_DELAY_BY_ORIGIN_SQL = "SELECT Origin, CAST(sum(DepDelay) AS BIGINT) AS total FROM ontime GROUP BY Origin"


def group_median_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median arrival delay per origin through the whole-group extension point."""
    return custom.apply_groups(ontime(spark, data_dir), ["Origin"], "ArrDelay",
                               custom.weighted_median, "median_arr")


GROUP_MEDIAN_UDF_SQL = "SELECT Origin, median(ArrDelay) AS median_arr FROM ontime GROUP BY Origin"


def _block_totals(column: str):
    def per_block(batch):
        import pyarrow as pa
        import pyarrow.compute as pc

        values = batch.column(batch.schema.get_field_index(column))
        total = pc.sum(values, min_count=1).as_py()
        return pa.RecordBatch.from_arrays(
            [pa.array([batch.num_rows], pa.int64()), pa.array([total], pa.int64())],
            names=["n", "total"])

    return per_block


def batch_totals_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and arrival-delay total per block of rows, summed over all blocks."""
    blocks = custom.map_batches(ontime(spark, data_dir).select("ArrDelay"),
                                _block_totals("ArrDelay"), "n long, total long")
    return blocks.agg(F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("n"),
                      F.sum("total").cast(T.LongType()).alias("total"))


BATCH_TOTALS_UDF_SQL = "SELECT count(*) AS n, CAST(sum(ArrDelay) AS BIGINT) AS total FROM ontime"


def distance_conflicts(flights: DataFrame) -> DataFrame:
    """Airport pairs whose recorded distance takes more than one value.

    Distance is fixed per origin-destination pair, so more than one value marks
    a data error. Per pair: flights with a distance, the number of distinct
    values and their range. The distinct count groups by (pair, distance)
    first, so a busy pair costs one row per distinct value.
    """
    df = flights.where(F.col("Distance").isNotNull())
    out = df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("Distance").alias("distances"),
        F.min("Distance").alias("distance_min"),
        F.max("Distance").alias("distance_max"))
    return out.where(F.col("distances") > 1)


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs of the flight table whose recorded distances disagree."""
    return distance_conflicts(ontime(spark, data_dir))


ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT Origin, Dest, count(*) AS flights, count(DISTINCT Distance) AS distances,
       min(Distance) AS distance_min, max(Distance) AS distance_max
FROM ontime WHERE Distance IS NOT NULL GROUP BY Origin, Dest HAVING count(DISTINCT Distance) > 1
"""


def _tally(value):
    return None if value is None else (1, value, value, value)


def _merge_tallies(a, b):
    return a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3])


def fold_table_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and extremes of arrival delay, by one fold of the whole table."""
    parts = [T.StructField(c, T.LongType()) for c in ("n", "total", "smallest", "largest")]
    folded = custom.fold_rows(ontime(spark, data_dir), [], ["ArrDelay"], _tally, _merge_tallies, parts)
    return folded.fillna(0, ["n"])


FOLD_TABLE_UDF_SQL = ("SELECT count(ArrDelay) AS n, CAST(sum(ArrDelay) AS BIGINT) AS total, "
                      "min(ArrDelay) AS smallest, max(ArrDelay) AS largest FROM ontime")


def _delay_pair(delay):
    return (0, 0) if delay is None else (delay, 1)


def _add_pairs(a, b):
    return a[0] + b[0], a[1] + b[1]


def fold_pairs_by_origin_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay total and count per origin, folded together as pairs."""
    parts = [T.StructField(c, T.LongType()) for c in ("total", "n")]
    return custom.fold_rows(ontime(spark, data_dir), ["Origin"], ["DepDelay"], _delay_pair, _add_pairs, parts)


FOLD_PAIRS_BY_ORIGIN_UDF_SQL = ("SELECT Origin, CAST(coalesce(sum(DepDelay), 0) AS BIGINT) AS total, "
                                "count(DepDelay) AS n FROM ontime GROUP BY Origin")


def _usable(arrival, distance, weekday):
    return arrival.notna() & distance.notna() & weekday.notna() & (arrival > -30) & (arrival < 720)


def filter_rows_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights that a caller's predicate accepts: here those the delay regression can use."""
    return custom.filter_rows(ontime(spark, data_dir), _usable, ["ArrDelay", "Distance", "DayOfWeek"])


FILTER_ROWS_UDF_SQL = f"SELECT * FROM ontime WHERE {SCREENED_SQL}"


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, and mean and median departure delay, per scheduled departure hour."""
    return ontime(spark, data_dir).groupBy(F.expr("CRSDepTime div 100").cast("int").alias("hour")).agg(
        F.count("*").alias("flights"), F.avg("DepDelay").alias("dep_mean"), F.median("DepDelay").alias("median_dep"))


DELAY_BY_DEPARTURE_HOUR_SQL = ("SELECT CRSDepTime // 100 AS hour, count(*) AS flights, avg(DepDelay) AS dep_mean, "
                               "median(DepDelay) AS median_dep FROM ontime GROUP BY 1")


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, completed flights and the share arriving less than 15 minutes late, per carrier and year."""
    completed = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    return ontime(spark, data_dir).groupBy("UniqueCarrier", "Year").agg(
        F.count("*").alias("flights"), F.count(F.when(completed, 1)).alias("completed"),
        F.avg(F.when(completed, (F.col("ArrDelay") < 15).cast("int"))).alias("on_time_share"))


CARRIER_ON_TIME_RATE_SQL = (
    "SELECT UniqueCarrier, Year, count(*) AS flights, count(*) FILTER (Cancelled = 0 AND Diverted = 0) AS completed, "
    "avg(CAST(ArrDelay < 15 AS INT)) FILTER (Cancelled = 0 AND Diverted = 0) AS on_time_share FROM ontime GROUP BY 1, 2")


def tail_number_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a missing, junk or usable tail number, per carrier and year."""
    tail = F.col("TailNum")
    kind = (F.when(tail.isNull() | (F.trim(tail) == ""), "missing")
            .when(tail.isin("0", "UNKNOW") | (F.length(tail) > 6), "junk").otherwise("usable"))
    return ontime(spark, data_dir).withColumn("kind", kind).groupBy("UniqueCarrier", "Year").agg(
        F.count("*").alias("flights"), *[F.count_if(F.col("kind") == k).alias(k) for k in ("missing", "junk", "usable")])


TAIL_NUMBER_QUALITY_SQL = (
    "SELECT UniqueCarrier, Year, count(*) AS flights, count(*) FILTER (k = 0) AS missing, count(*) FILTER (k = 1) AS junk, "
    "count(*) FILTER (k = 2) AS usable FROM (SELECT *, CASE WHEN TailNum IS NULL OR trim(TailNum) = '' THEN 0 "
    "WHEN TailNum IN ('0', 'UNKNOW') OR length(TailNum) > 6 THEN 1 ELSE 2 END AS k FROM ontime) GROUP BY 1, 2")
