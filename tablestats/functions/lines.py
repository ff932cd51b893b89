"""Expressions over raw comma-separated lines.

Lines are split on every comma with no quoting rules, as the landed files are
written. All checks are built-in expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.schema import (
    FLIGHT_FIELDS,
    HEADER_MARKER,
    INTEGER_POSITIONS,
    MISSING_TOKEN,
    TEXT_POSITIONS,
)

# An integer field: optional minus sign and digits (range checked separately).
# `\z` anchors at the very end: `$` would also match before a trailing carriage return.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# A whole field that is exactly NA: preceded by start or comma, followed by comma or end.
MISSING_FIELD_PATTERN = r"(?<![^,])NA(?![^,])"
# Field shapes of a well-formed line: integer fields are NA or digits, text is anything but a comma.
_INTEGER_FIELD = "(?:NA|-?[0-9]+)"
_TEXT_FIELD = "[^,]*"
WELL_FORMED_PATTERN = (r"\A" + ",".join(_TEXT_FIELD if i in TEXT_POSITIONS else _INTEGER_FIELD
                                        for i in range(len(FLIGHT_FIELDS))) + r"\z")
# Digit runs this long may fall outside 32 bits; only such lines need the exact range check.
_LONG_NUMBER_PATTERN = "[0-9]{10}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(value: Column | str = "value", sep: str = ",") -> Column:
    """Split a line on every separator; trailing empty fields are kept."""
    return F.split(_col(value), sep, -1)


def first_field(value: Column | str = "value", sep: str = ",") -> Column:
    """Text before the first separator (the whole line when there is none)."""
    return F.substring_index(_col(value), sep, 1)


def is_header(value: Column | str = "value", marker: str = HEADER_MARKER) -> Column:
    """True for a header line: its first field is exactly the marker."""
    return first_field(value) == F.lit(marker)


def field_at(parts: Column | str, position: int) -> Column:
    """Field at a zero-based position; null past the end of the line."""
    return F.get(_col(parts), position)


def integer_field_ok(field: Column) -> Column:
    """An integer field is `NA` or an optional minus and digits within 32 bits."""
    return (field == F.lit(MISSING_TOKEN)) | (
        field.rlike(INTEGER_PATTERN) & field.try_cast("int").isNotNull()
    )


def comma_count(value: Column | str = "value") -> Column:
    """Number of commas in a line, without splitting it."""
    v = _col(value)
    return F.length(v) - F.length(F.translate(v, ",", ""))


def integer_fields_in_range(parts: Column) -> Column:
    """True when every integer field of a split 29-field line is `NA` or fits 32 bits."""
    ok = None
    for i in INTEGER_POSITIONS:
        c = integer_field_ok(field_at(parts, i))
        ok = c if ok is None else (ok & c)
    return ok


def malformed_reason(value: Column | str = "value", parts: Column | str | None = None) -> Column:
    """Why a non-header line cannot be typed, or null when it is well-formed.

    `blank` for an empty line, else `field_count` when it does not have exactly
    29 fields, else `bad_integer` when an integer field is neither `NA` nor a
    32-bit integer. A well-formed line costs one anchored pattern; the reason
    is worked out only for the others, and lines are split for the exact range
    check only when they hold a run of ten or more digits.
    """
    v = _col(value)
    p = fields(v) if parts is None else _col(parts)
    shape_ok = v.rlike(WELL_FORMED_PATTERN)
    range_ok = ~v.rlike(_LONG_NUMBER_PATTERN) | integer_fields_in_range(p)
    return (
        F.when(shape_ok & range_ok, F.lit(None).cast("string"))
        .when(v == F.lit(""), F.lit("blank"))
        .when(comma_count(v) != len(FLIGHT_FIELDS) - 1, F.lit("field_count"))
        .otherwise(F.lit("bad_integer"))
    )


def typed_fields(parts: Column | str, sentinel: int | None = None) -> list[Column]:
    """The 29 typed columns of a well-formed line, in file order.

    `NA` becomes null, or the sentinel (as a number or its text) when one is given.
    """
    p = _col(parts)
    out = []
    for i, name in enumerate(FLIGHT_FIELDS):
        f = field_at(p, i)
        missing = f == F.lit(MISSING_TOKEN)
        if i in TEXT_POSITIONS:
            fill = F.lit(None).cast("string") if sentinel is None else F.lit(str(sentinel))
            out.append(F.when(missing, fill).otherwise(f).alias(name))
        else:
            fill = F.lit(None).cast("int") if sentinel is None else F.lit(sentinel).cast("int")
            out.append(F.when(missing, fill).otherwise(f.try_cast("int")).alias(name))
    return out


def replace_missing_fields(value: Column | str = "value", sentinel: str = "-9999") -> Column:
    """Rewrite every whole field that is exactly `NA` as the sentinel text.

    One look-around pattern covers runs of adjacent `NA` fields and both ends of
    the line; `NAS`, `BNA` and `NA` followed by a carriage return are kept.
    """
    return F.regexp_replace(_col(value), MISSING_FIELD_PATTERN, sentinel)
