"""The flight record: 29 fields in file order, plus two load columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 fields of an airline on-time record, in file order.
FLIGHT_FIELDS: tuple[str, ...] = (
    "Year", "Month", "DayOfMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
)

# Zero-based positions of the text fields; every other field is an integer.
TEXT_POSITIONS: frozenset[int] = frozenset({8, 10, 16, 17, 22})
INTEGER_POSITIONS: tuple[int, ...] = tuple(
    i for i in range(len(FLIGHT_FIELDS)) if i not in TEXT_POSITIONS
)

# Load columns carried by the typed table next to the 29 fields.
LOAD_COLUMNS: tuple[str, ...] = ("source_file", "loaded_at")
ONTIME_COLUMNS: tuple[str, ...] = FLIGHT_FIELDS + LOAD_COLUMNS

# Columns that identify one flight; a corrected re-delivery shares them.
FLIGHT_KEY: tuple[str, ...] = (
    "Year", "Month", "DayOfMonth", "UniqueCarrier", "FlightNum", "Origin",
    "Dest", "CRSDepTime",
)

# Marker of a header line: its first comma-separated field.
HEADER_MARKER = "Year"
# Text of a missing field in landed lines.
MISSING_TOKEN = "NA"
# Sentinel the legacy typed load writes in place of a missing field.
SENTINEL = -9999


def position(name: str) -> int:
    """Zero-based position of a flight field in a landed line."""
    return FLIGHT_FIELDS.index(name)


def flight_schema() -> T.StructType:
    """The 29 typed fields: 32-bit integers, text for the five code fields."""
    return T.StructType([
        T.StructField(name, T.StringType() if i in TEXT_POSITIONS else T.IntegerType(), True)
        for i, name in enumerate(FLIGHT_FIELDS)
    ])


def ontime_schema() -> T.StructType:
    """The typed table as stored: 29 fields, the source file and load time."""
    return T.StructType(
        flight_schema().fields
        + [T.StructField("source_file", T.StringType(), True),
           T.StructField("loaded_at", T.TimestampType(), True)]
    )


def lines_schema() -> T.StructType:
    """Landed lines: file, 1-based line number, arrival time and text."""
    return T.StructType([
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ])
