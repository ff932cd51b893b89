"""What the delay model can tell beyond its coefficients: fair comparisons, certainty, odds, unexplained delays.

All jobs use the screened flights and the design of `tablestats.plans.model`. An unknown weekday, no
rows or a design that doesn't determine every coefficient is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.design import DESIGN_TERMS, RESPONSE
from tablestats.operators import clean, inference, regression
from tablestats.operators.medians import exact_median_by
from tablestats.operators.prepare import cached
from tablestats.plans.landed import PARSED_LINES_SQL
from tablestats.plans.model import DESIGN_SQL, FIT_SQL, fit_quality, screened_design
from tablestats.plans.tables import ontime, ontime_lines

#: A flight is late from this many minutes on.
LATE_MINUTES = 15


def airport_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay on distance and weekday with an intercept per origin: how airports compare on equal flights."""
    return inference.ols_with_group_intercepts(screened_design(ontime(spark, data_dir), ["Origin"]), "Origin")


def delay_drivers_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What carrier, origin, destination and date each add to a delay, beside distance and weekday."""
    codes = [F.col(c).alias(kind) for kind, c in (("carrier", "UniqueCarrier"), ("origin", "Origin"), ("dest", "Dest"))]
    date = F.concat_ws("-", "Year", "Month", "DayOfMonth").alias("date")
    return inference.additive_effects(screened_design(ontime(spark, data_dir), [*codes, date]), ["carrier", "origin", "dest"], "date")


def ols_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay model's coefficients with errors for independent flights and for flights that share their day's luck."""
    days = ["Year", "Month", "DayOfMonth"]
    return inference.ols_standard_errors(screened_design(ontime(spark, data_dir), days), days, name="se_by_day")


def late_arrival_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How distance and weekday change the odds of an arrival 15 minutes late or more."""
    late = (F.col(RESPONSE) >= LATE_MINUTES).cast("int").alias("late")
    return inference.logistic(screened_design(ontime(spark, data_dir)).select("*", late), "late")


def unexplained_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median residual and median absolute residual of the delay model per origin."""
    design = screened_design(ontime(spark, data_dir), ["Origin"])
    beta, _ = regression.ols_coefficients(design)
    residuals = design.select("Origin", (F.col(RESPONSE) - regression.predict(design, beta)).alias("residual"))
    signed = exact_median_by(residuals, ["Origin"], "residual", "median_residual")
    absolute = exact_median_by(residuals.withColumn("residual", F.abs("residual")), ["Origin"], "residual", "median_abs_residual", n="_n")
    same = F.col("Origin").eqNullSafe(F.col("_origin"))
    return signed.join(absolute.withColumnRenamed("Origin", "_origin"), same).select("Origin", "n", "median_residual", "median_abs_residual")


UNEXPLAINED_DELAY_BY_ORIGIN_SQL = "WITH " + FIT_SQL.format(source="ontime", extra="") + (
    ", r AS (SELECT s.Origin, s.y - (a.a + (SELECT b FROM slope) * s.x) AS e FROM s JOIN a ON s.d = a.d) "
    "SELECT Origin, count(*) AS n, median(e) AS median_residual, median(abs(e)) AS median_abs_residual FROM r GROUP BY Origin")


def delay_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of squares, coefficients and quality of the delay model, from landed lines that are parsed once.

    The prepared rows stay cached for the three analyses and are released afterwards, after an error too.
    """
    with cached(screened_design(clean.parse_lines(ontime_lines(spark, data_dir)))) as design:
        beta, sums = regression.ols_coefficients(design)
        rows = [("sum_squares", r.term, r.value) for r in regression.sum_squares(design).collect()]
        rows += [("fit", term, float(b)) for term, b in zip(DESIGN_TERMS, beta)]
        rows += [("quality", name, None if value is None else float(value)) for name, value in fit_quality(design, beta, sums).first().asDict().items()]
    return spark.createDataFrame(rows, "analysis string, term string, value double")


_LINES_DESIGN_SQL = DESIGN_SQL.replace("FROM ontime", "FROM parsed")
DELAY_MODEL_REPORT_SQL = PARSED_LINES_SQL + ", " + FIT_SQL.format(source="parsed", extra="") + (
    f", z AS ({_LINES_DESIGN_SQL}), fitted AS (SELECT s.y, s.y - (a.a + (SELECT b FROM slope) * s.x) AS e FROM s JOIN a ON s.d = a.d), "
    "q AS (SELECT CAST(count(*) AS DOUBLE) AS n, sum(e * e) AS rss, sum((y - (SELECT avg(y) FROM s)) * (y - (SELECT avg(y) FROM s))) AS tss FROM fitted) "
    + " UNION ALL ".join(f"SELECT 'sum_squares' AS analysis, '{c}' AS term, sum({c} * {c}) AS value FROM z" for c in (*DESIGN_TERMS, RESPONSE))
    + " UNION ALL SELECT 'fit', term, estimate FROM coef"
    + "".join(f" UNION ALL SELECT 'quality', '{name}', {value} FROM q" for name, value in (
        ("n", "n"), ("rss", "rss"), ("rmse", "sqrt(rss / n)"), ("tss", "tss"), ("r2", "1 - rss / tss"))))
