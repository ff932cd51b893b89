"""File jobs: loading landed text into Parquet, exporting text, and reading back.

Every job writes to folders that must not exist yet (an existing path is an
error unless overwriting is asked for) and returns what it reads back, so the
result shows the files hold what was meant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablestats.operators import clean
from tablestats.operators.prepare import rebalance
from tablestats.plans.tables import ontime, table_path
from tablestats.schema import FLIGHT_FIELDS, ONTIME_COLUMNS, SENTINEL
from tablestats.sources.parquet import read_parquet, write_parquet
from tablestats.sources.paths import scratch_path
from tablestats.sources.text import format_typed_lines, lines_with_position, read_lines, write_lines

SFO = "SFO"


@dataclass(frozen=True)
class IngestResult:
    """Where a load put its typed table and its quarantined lines."""

    table: str
    quarantine: str


def ingest_landed_files(spark: SparkSession, landing: str, out_dir: str,
                        mode: str = "errorifexists", sentinel: int | None = None) -> IngestResult:
    """Load every landed text file under `landing` into `<out_dir>/flights` and `/quarantine`.

    Well-formed data lines are typed into `flights`, in one pass over the text.
    Header lines give no row. Malformed lines go to `quarantine` with `file_name,
    line_no, value, reason`. With `sentinel`, a missing field is written as the
    sentinel instead of null.
    """
    result = IngestResult(f"{out_dir}/flights", f"{out_dir}/quarantine")
    lines = read_lines(spark, landing)
    write_parquet(clean.parse_lines(lines, sentinel=sentinel), result.table, mode=mode)
    write_parquet(clean.quarantine_lines(lines_with_position(lines, landing)), result.quarantine, mode=mode)
    return result


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A written table, read in a new session with the schema stored in its files, or the given one."""
    return read_parquet(spark, path, new_session=True, schema=schema)


def ingest_flight_lines(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """Load landed text files into the typed flight table and read it back in a new session."""
    out_dir = out_dir or scratch_path(spark, "ingest")
    result = ingest_landed_files(spark, landing, out_dir)
    return read_back(spark, result.table).select(*FLIGHT_FIELDS)


def ingest_with_sentinels(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """The legacy typed load: every missing field becomes -9999 before typing."""
    out_dir = out_dir or scratch_path(spark, "ingest-sentinels")
    result = ingest_landed_files(spark, landing, out_dir, sentinel=SENTINEL)
    return read_back(spark, result.table).select(*FLIGHT_FIELDS)


def write_typed_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Export the typed flights as comma-separated text with `NA` for missing values."""
    path = out_dir or scratch_path(spark, "typed-text")
    write_lines(format_typed_lines(ontime(spark, data_dir)), path, mode=mode)
    return spark.read.option("lineSep", "\n").text(path)


WRITE_TYPED_TEXT_SQL = "SELECT concat_ws(',', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'NA')" for c in FLIGHT_FIELDS) + ") AS value FROM ontime"


def write_parquet_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Store the flights as Parquet with one folder per year, and read them back.

    Rows of a year are brought together first, so a small year becomes one file
    and a large one as many as its size asks for.
    """
    path = out_dir or scratch_path(spark, "by-year")
    flights = ontime(spark, data_dir)
    write_parquet(rebalance(flights, None, "Year"), path, partition_by=["Year"], mode=mode)
    return read_back(spark, path, flights.schema).select(*ONTIME_COLUMNS)


WRITE_PARQUET_BY_YEAR_SQL = "SELECT * FROM ontime"


def reload_parquet_subset(spark: SparkSession, data_dir: str, origin: str = SFO) -> DataFrame:
    """Read the stored flight table in a new session and select flights leaving one origin."""
    df = read_back(spark, table_path(data_dir, "ontime"))
    return df.where(F.col("Origin") == F.lit(origin)).select("Dest", "ArrDelay")


RELOAD_PARQUET_SUBSET_SQL = "SELECT Dest, ArrDelay FROM ontime WHERE Origin = 'SFO'"
