"""Cleaning: header removal, field extraction, missing values, filters and the screen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.functions.design import DELAY_LOWER, DELAY_UPPER, screen_condition
from tablestats.functions.lines import (
    field_at,
    fields,
    is_header,
    malformed_reason,
    replace_missing_fields,
    typed_fields,
)
from tablestats.schema import HEADER_MARKER
from tablestats.sources.text import number_lines

LINE_KEY = ("file_name", "line_no")


def drop_headers(lines: DataFrame, marker: str = HEADER_MARKER, value: str = "value") -> DataFrame:
    """Remove header lines, recognised by their first field, wherever they are."""
    return lines.where(~is_header(value, marker))


def extract_fields(lines: DataFrame, positions: Mapping[str, int], keep: Sequence[str] = LINE_KEY,
                   value: str = "value", sep: str = ",") -> DataFrame:
    """Pick fields out of each line by zero-based position, as text; null past the end."""
    parts = fields(value, sep)
    return lines.select(*keep, *[field_at(parts, i).alias(name) for name, i in positions.items()])


def replace_missing(lines: DataFrame, sentinel: str = "-9999", keep: Sequence[str] = LINE_KEY,
                    value: str = "value") -> DataFrame:
    """Rewrite every whole `NA` field of each non-header line as the sentinel text."""
    return drop_headers(lines, value=value).select(
        *keep, replace_missing_fields(value, sentinel).alias(value))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add `_parts` (the split line), `is_header` and `reason` (null when loadable).

    A header line has a null reason and `is_header` true; a well-formed data
    line has both false or null; every other line has its reason.
    """
    return (lines
            .withColumn("_parts", fields(value))
            .withColumn("is_header", is_header(value))
            .withColumn("reason", F.when(~F.col("is_header"),
                                         malformed_reason(value, "_parts"))))


def data_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Well-formed data lines, with `_parts` holding their 29 fields as text."""
    c = classify_lines(lines, value)
    return c.where(~F.col("is_header") & F.col("reason").isNull()).drop("is_header", "reason")


def malformed_lines(lines: DataFrame, keep: Sequence[str] = LINE_KEY,
                    value: str = "value") -> DataFrame:
    """Non-header lines the strict typed load cannot parse, with the reason."""
    c = classify_lines(lines, value)
    return c.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Malformed lines of landed files as `file_name, line_no, value, reason`.

    `raw` has the lines with their positions (see `lines_with_position`); only the
    malformed ones get a number.
    """
    bad = malformed_lines(raw, keep=("file_name", "_block", "_row"))
    return number_lines(raw, bad).select(*LINE_KEY, "value", "reason")


def parse_lines(lines: DataFrame, sentinel: int | None = None, keep: Sequence[str] = (),
                value: str = "value") -> DataFrame:
    """Type the well-formed data lines into the 29 flight columns.

    `NA` becomes null, or the sentinel when one is given (text fields get its text).
    """
    # A generated column is computed once; a projected one would be split again for each field.
    d = data_lines(lines, value).withColumn("_parts", F.explode(F.array("_parts")))
    return d.select(*keep, *typed_fields("_parts", sentinel))


def line_audit(lines: DataFrame, file_col: str = "file_name", value: str = "value") -> DataFrame:
    """Per file: arrival time, all lines, header lines, loadable lines and malformed lines."""
    c = classify_lines(lines, value)
    header = F.col("is_header")
    bad = F.col("reason").isNotNull()
    return c.groupBy(file_col).agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~header & ~bad).alias("data_lines"),
        F.count_if(bad).alias("malformed_lines"),
    )


def fill_with_flags(df: DataFrame, cols: Sequence[str], fill: int = 0,
                    suffix: str = "_ok") -> DataFrame:
    """Replace nulls with `fill` and add a 0/1 flag per column for a present value."""
    out = [F.coalesce(F.col(c), F.lit(fill)).cast(df.schema[c].dataType).alias(c) for c in cols]
    flags = [F.col(c).isNotNull().cast("int").alias(f"{c}{suffix}") for c in cols]
    return df.select(*out, *flags)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose column contains the text, case-sensitive and untrimmed."""
    return df.where(F.col(col).contains(text))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals the value exactly."""
    return df.where(F.col(col) == F.lit(value))


def screen(df: DataFrame, response: str = "ArrDelay",
           required: Sequence[str] = ("ArrDelay", "Distance", "DayOfWeek"),
           lower: float = DELAY_LOWER, upper: float = DELAY_UPPER,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Complete cases with the response strictly inside (lower, upper)."""
    out = df.where(screen_condition(response, tuple(required), lower, upper))
    return out.select(*columns) if columns else out


def first_reason(cases: Sequence[tuple[str, Column]], otherwise: str) -> Column:
    """The name of the first case whose condition holds, else `otherwise`."""
    expr = None
    for name, cond in cases:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))
