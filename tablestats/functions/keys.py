"""Composite labels, such as the carrier-month-origin-destination route key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.schema import MISSING_TOKEN

ROUTE_KEY_COLUMNS = ("UniqueCarrier", "Month", "Origin", "Dest")


def composite_key(cols, sep: str = "-", missing: str = MISSING_TOKEN) -> Column:
    """Join columns as text with a separator, writing `NA` for a null.

    Integers are written without padding; text keeps its case and spaces.
    `concat_ws` would skip nulls, so each part is filled first.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(missing))
             for c in cols]
    return F.concat_ws(sep, *parts)


def row_fingerprint(columns) -> Column:
    """SHA-256 of a row's values, nulls included, as the key that identifies an exact repeat.

    Remembering 32 bytes per distinct row instead of the row keeps the
    state of a deduplication small; JSON keeps field names, so a null can never be
    mistaken for a value.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "true"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), options), 256))


def clean_code(col: str) -> Column:
    """An airport code without surrounding spaces and with a-z as capitals; other characters stay."""
    return F.translate(F.trim(col), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def route_key(sep: str = "-") -> Column:
    """The carrier-month-origin-destination label of a typed flight row."""
    return composite_key(ROUTE_KEY_COLUMNS, sep)


def route_key_from_text(parts: Column, sep: str = "-") -> Column:
    """The same label built from a split landed line, its texts unchanged."""
    from tablestats.functions.lines import field_at
    from tablestats.schema import position

    return F.concat_ws(sep, *[field_at(parts, position(c)) for c in ROUTE_KEY_COLUMNS])
