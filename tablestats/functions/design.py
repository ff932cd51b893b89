"""The delay regression: its screen and its design columns.

The model is arrival delay on an intercept, distance in thousands of miles and
six weekday dummies, with Monday (weekday 1) as the baseline level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the eight design terms, in coefficient order, and of the response.
DESIGN_TERMS: tuple[str, ...] = ("x0", "x1", "x2", "x3", "x4", "x5", "x6", "x7")
RESPONSE = "y"
# Weekday levels: 1 is the baseline, 2 to 7 get a dummy each.
WEEKDAY_LEVELS: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
# Strict screening bounds of the arrival delay, in minutes.
DELAY_LOWER = -30
DELAY_UPPER = 720


def screen_condition(
    response: str = "ArrDelay",
    required: tuple[str, ...] = ("ArrDelay", "Distance", "DayOfWeek"),
    lower: float = DELAY_LOWER,
    upper: float = DELAY_UPPER,
) -> Column:
    """Complete cases with the response strictly between the bounds."""
    cond = None
    for c in required:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    bounded = (F.col(response) > F.lit(lower)) & (F.col(response) < F.lit(upper))
    return cond & bounded


def checked_level(col: str = "DayOfWeek", levels=WEEKDAY_LEVELS) -> Column:
    """The categorical value, or a job failure when it is not a known level."""
    c = F.col(col)
    return F.when(c.isin(*levels), c).otherwise(
        F.raise_error(F.concat(F.lit(f"unknown {col} level: "), c.cast("string")))
    )


def design_columns(
    response: str = "ArrDelay",
    numeric: str = "Distance",
    scale: float = 1000.0,
    categorical: str = "DayOfWeek",
    levels=WEEKDAY_LEVELS,
) -> list[Column]:
    """x0 = 1, x1 = numeric / scale, one dummy per non-baseline level, y = response."""
    level = checked_level(categorical, levels)
    cols = [F.lit(1.0).alias("x0"), (F.col(numeric) / F.lit(scale)).cast("double").alias("x1")]
    for k, lv in enumerate(levels[1:], start=2):
        cols.append((level == F.lit(lv)).cast("double").alias(f"x{k}"))
    cols.append(F.col(response).cast("double").alias(RESPONSE))
    return cols


def dummies(col: str, levels, prefix: str) -> list[Column]:
    """One 0/1 column per level, `<prefix>_<level>`; a null or unlisted value has 0 in all of them."""
    return [F.coalesce((F.col(col) == F.lit(level)).cast("double"), F.lit(0.0)).alias(f"{prefix}_{level}") for level in levels]
