"""Analyses of the landed text lines, straight from `file_name, line_no, value`.

A line is split on every comma with no quoting. A header has first field
`Year`; a well-formed data line has exactly 29 fields whose integer fields are
`NA` or 32-bit integers. Every `*_SQL` constant states the result in SQL over a
view `ontime_lines`, with the parsing spelled out in `PARSED_LINES_SQL`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.keys import route_key_from_text
from tablestats.functions.lines import field_at
from tablestats.operators import clean, summaries
from tablestats.plans.tables import ontime_lines
from tablestats.schema import FLIGHT_FIELDS, INTEGER_POSITIONS, TEXT_POSITIONS, position
from tablestats.sources.text import write_lines
from tablestats.sources.paths import scratch_path

SFO = "SFO"


def _int_ok_sql(i: int) -> str:
    f = f"p[{i + 1}]"
    return (f"({f} = 'NA' OR (regexp_full_match({f}, '-?[0-9]+') "
            f"AND TRY_CAST({f} AS INTEGER) IS NOT NULL))")


def _typed_sql(i: int, name: str) -> str:
    f = f"p[{i + 1}]"
    if i in TEXT_POSITIONS:
        return f"CASE WHEN {f} = 'NA' THEN NULL ELSE {f} END AS {name}"
    return f"CASE WHEN {f} = 'NA' THEN NULL ELSE CAST({f} AS INTEGER) END AS {name}"


# Common table expressions that classify every line (`classified`: is_header,
# reason) and type the well-formed data lines (`parsed`: the 29 columns).
PARSED_LINES_SQL = (
    "WITH split_lines AS (SELECT file_name, line_no, arrived_at, value, "
    "string_split(value, ',') AS p, split_part(value, ',', 1) = 'Year' AS is_header "
    "FROM ontime_lines), "
    "classified AS (SELECT *, CASE WHEN is_header THEN NULL WHEN value = '' THEN 'blank' "
    f"WHEN len(p) <> {len(FLIGHT_FIELDS)} THEN 'field_count' "
    "WHEN NOT (" + " AND ".join(_int_ok_sql(i) for i in INTEGER_POSITIONS) + ") "
    "THEN 'bad_integer' END AS reason FROM split_lines), "
    "parsed AS (SELECT file_name, line_no, p, "
    + ", ".join(_typed_sql(i, n) for i, n in enumerate(FLIGHT_FIELDS))
    + " FROM classified WHERE NOT is_header AND reason IS NULL) "
)


def _data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.data_lines(ontime_lines(spark, data_dir))


def _origin_text(parts: str = "_parts"):
    f = field_at(F.col(parts), position("Origin"))
    return F.when(f == F.lit("NA"), F.lit(None).cast("string")).otherwise(f)


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and departure-delay fields of every line, as text, by zero-based position."""
    return clean.extract_fields(ontime_lines(spark, data_dir),
                                {"origin": position("Origin"), "dep_delay": position("DepDelay")})


EXTRACT_FIELDS_SQL = ("SELECT file_name, line_no, string_split(value, ',')[17] AS origin, "
                      "string_split(value, ',')[16] AS dep_delay FROM ontime_lines")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is not a header, wherever the headers are."""
    return clean.drop_headers(ontime_lines(spark, data_dir)).select("file_name", "line_no", "value")


DROP_HEADER_LINES_SQL = ("SELECT file_name, line_no, value FROM ontime_lines "
                         "WHERE split_part(value, ',', 1) <> 'Year'")


def replace_missing_tokens(spark: SparkSession, data_dir: str, sentinel: str = "-9999") -> DataFrame:
    """Non-header lines with every whole `NA` field rewritten as the sentinel."""
    return clean.replace_missing(ontime_lines(spark, data_dir), sentinel)


REPLACE_MISSING_TOKENS_SQL = (
    "SELECT file_name, line_no, array_to_string(list_transform(string_split(value, ','), "
    "lambda f: CASE WHEN f = 'NA' THEN '-9999' ELSE f END), ',') AS value "
    "FROM ontime_lines WHERE split_part(value, ',', 1) <> 'Year'"
)


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line the strict typed load rejects, with the reason."""
    return clean.malformed_lines(ontime_lines(spark, data_dir))


MALFORMED_LINE_REPORT_SQL = PARSED_LINES_SQL + (
    "SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL")


def file_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: arrival time and its header, loadable and malformed lines."""
    return clean.line_audit(ontime_lines(spark, data_dir))


FILE_LINE_AUDIT_SQL = PARSED_LINES_SQL + (
    "SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines, "
    "count(*) FILTER (WHERE is_header) AS header_lines, "
    "count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS data_lines, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines "
    "FROM classified GROUP BY file_name")


def _origin_counts(data: DataFrame) -> DataFrame:
    return data.groupBy(_origin_text().alias("Origin")).agg(F.count(F.lit(1)).alias("n"))


def origin_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin text of the well-formed data lines, checked against their total.

    The job fails if the counts do not add up to the number of data lines.
    """
    data = _data_lines(spark, data_dir).select(_origin_text().alias("Origin"))
    return summaries.checked_counts(data, ["Origin"], "n")


ORIGIN_FLIGHT_COUNTS_SQL = PARSED_LINES_SQL + "SELECT Origin, count(*) AS n FROM parsed GROUP BY Origin"


def origin_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the per-origin counts summed, the data line count, and whether they agree."""
    data = _data_lines(spark, data_dir).select(_origin_text().alias("Origin"))
    return summaries.reconcile_counts(data, ["Origin"])


ORIGIN_COUNT_RECONCILE_SQL = PARSED_LINES_SQL + (
    "SELECT CAST((SELECT sum(n) FROM (SELECT count(*) AS n FROM parsed GROUP BY Origin)) AS BIGINT) "
    "AS group_total, (SELECT count(*) FROM parsed) AS n_rows, "
    "(SELECT sum(n) FROM (SELECT count(*) AS n FROM parsed GROUP BY Origin)) = "
    "(SELECT count(*) FROM parsed) AS ok")


def origin_count_lookup(spark: SparkSession, data_dir: str, origin: str = SFO) -> DataFrame:
    """The flight count of one origin, or no row when it has no flight."""
    return summaries.lookup(_origin_counts(_data_lines(spark, data_dir)), Origin=origin)


ORIGIN_COUNT_LOOKUP_SQL = PARSED_LINES_SQL + (
    "SELECT Origin, count(*) AS n FROM parsed WHERE Origin = 'SFO' GROUP BY Origin")


def origin_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin text: data lines, and total, count and mean of the departure delays."""
    data = _data_lines(spark, data_dir)
    dep = field_at(F.col("_parts"), position("DepDelay"))
    typed = data.select(_origin_text().alias("Origin"),
                        F.when(dep == F.lit("NA"), F.lit(None).cast("int"))
                        .otherwise(dep.try_cast("int")).alias("DepDelay"))
    out = summaries.sum_count_by(typed, ["Origin"], "DepDelay", rows="flights")
    return out.select("Origin", "flights", "total", "n", "mean")


ORIGIN_DELAY_TOTALS_SQL = PARSED_LINES_SQL + (
    "SELECT Origin, count(*) AS flights, CAST(sum(DepDelay) AS BIGINT) AS total, "
    "count(DepDelay) AS n, sum(DepDelay) / count(DepDelay) AS mean FROM parsed GROUP BY Origin")


def route_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median delays per carrier-month-origin-destination label of the data lines."""
    data = _data_lines(spark, data_dir)
    labelled = data.select(route_key_from_text(F.col("_parts")).alias("route_key"),
                           *_typed_delays())
    return summaries.median_by(labelled, ["route_key"],
                               {"median_arr": "ArrDelay", "median_dep": "DepDelay"})


def _typed_delays():
    """Arrival and departure delays of a split data line, `NA` as null."""
    out = []
    for name in ("ArrDelay", "DepDelay"):
        f = field_at(F.col("_parts"), position(name))
        out.append(F.when(f == F.lit("NA"), F.lit(None).cast("int"))
                   .otherwise(f.try_cast("int")).alias(name))
    return out


ROUTE_MONTH_MEDIANS_SQL = PARSED_LINES_SQL + (
    "SELECT concat_ws('-', p[9], p[2], p[17], p[18]) AS route_key, median(ArrDelay) AS median_arr, "
    "median(DepDelay) AS median_dep FROM parsed GROUP BY 1")


def sfo_lines(lines: DataFrame, text: str = SFO) -> DataFrame:
    """Non-header lines with at least 17 fields whose origin field contains the text."""
    parts = F.split(F.col("value"), ",", -1)
    return (clean.drop_headers(lines)
            .where((F.size(parts) >= position("Origin") + 1)
                   & field_at(parts, position("Origin")).contains(text))
            .select("value"))


def sfo_lines_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw lines of flights from SFO as a text folder and as one text file.

    Both folders are new (an existing one is an error). Returns the lines read
    back from the single-file folder.
    """
    out_dir = out_dir or scratch_path(spark, "sfo-lines")
    kept = sfo_lines(ontime_lines(spark, data_dir))
    write_lines(kept, f"{out_dir}/parts")
    write_lines(kept, f"{out_dir}/single", single_file=True)
    return spark.read.option("lineSep", "\n").text(f"{out_dir}/single")


SFO_LINES_EXPORT_SQL = (
    "SELECT value FROM ontime_lines WHERE split_part(value, ',', 1) <> 'Year' "
    "AND len(string_split(value, ',')) >= 17 AND contains(string_split(value, ',')[17], 'SFO')")
