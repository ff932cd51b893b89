"""The delay regression: arrival delay on distance and weekday.

Screened rows have arrival delay, distance and weekday present and
-30 < ArrDelay < 720. The design is x0 = 1, x1 = distance / 1000 and dummies
x2..x7 for weekdays 2..7 (Monday is the baseline); y is the arrival delay.
Every fit scans the data once for the sums of products; solves and sweeps then
work on those 45 numbers. The `*_SQL` constants state exact results without
any matrix algebra: with one intercept per weekday and a common slope, the
slope is the pooled within-weekday regression slope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.design import DESIGN_TERMS, RESPONSE, design_columns, dummies, screen_condition
from tablestats.operators import clean, regression
from tablestats.plans.flights import SCREENED_SQL
from tablestats.plans.landed import PARSED_LINES_SQL
from tablestats.plans.tables import ontime, ontime_lines

# Coefficients at which the coordinate-descent numerators are evaluated: β_j = j − 3.
PARTIAL_RESIDUAL_BETA = tuple(float(j - 3) for j in range(len(DESIGN_TERMS)))
# Stopping rule of the descent: L1 change tolerance and the sweep cap.
DESCENT_TOLERANCE = 1e-3
DESCENT_MAX_SWEEPS = 11
DESCENT_UNCAPPED_SWEEPS = 100000
# Last year of the training rows in the holdout evaluation.
HOLDOUT_LAST_TRAIN_YEAR = 2005


def screened_design(df: DataFrame, keep=()) -> DataFrame:
    """Design rows of the screened flights, with any kept columns in front."""
    return df.where(screen_condition()).select(*keep, *design_columns())


def _design(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return screened_design(ontime(spark, data_dir), keep)


def _line_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return screened_design(clean.parse_lines(ontime_lines(spark, data_dir)))


# SQL: the screened design, as z0..z8.
DESIGN_SQL = (
    "SELECT CAST(1 AS DOUBLE) AS x0, Distance / 1000.0 AS x1, "
    + ", ".join(f"CAST(DayOfWeek = {d} AS DOUBLE) AS x{d}" for d in range(2, 8))
    + f", CAST(ArrDelay AS DOUBLE) AS y FROM ontime WHERE {SCREENED_SQL}"
)
_Z = list(DESIGN_TERMS) + ["y"]


def _gram_sql(rows: int) -> str:
    body = " UNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, sum({_Z[i]} * {_Z[j]}) AS value FROM z"
        for i in range(rows) for j in range(len(_Z)))
    return f"WITH z AS ({DESIGN_SQL}) {body}"


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screened flight as its design row `x0..x7, y`."""
    return _design(spark, data_dir)


DESIGN_MATRIX_SQL = DESIGN_SQL


def cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 x 9 matrix [XᵀX | Xᵀy] in long form, from one aggregate."""
    return regression.gram(_design(spark, data_dir), rows=len(DESIGN_TERMS))


CROSS_PRODUCTS_SQL = _gram_sql(len(DESIGN_TERMS))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9 x 9 matrix ZᵀZ of Z = [X, y] in long form, from one aggregate."""
    return regression.gram(_design(spark, data_dir))


GRAM_MATRIX_SQL = _gram_sql(len(_Z))


def sum_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squares of each design column and the response."""
    return regression.sum_squares(_design(spark, data_dir))


SUM_SQUARES_SQL = f"WITH z AS ({DESIGN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS term, sum({c} * {c}) AS value FROM z" for c in _Z)


def partial_residual(spark: SparkSession, data_dir: str,
                     beta=PARTIAL_RESIDUAL_BETA) -> DataFrame:
    """Per coordinate p: Σ x_p (y − Σ_{j≠p} x_j β_j) at fixed coefficients."""
    return regression.partial_residual(_design(spark, data_dir), beta)


def _partial_residual_sql(beta) -> str:
    parts = []
    for p, t in enumerate(DESIGN_TERMS):
        fitted = " + ".join(f"{c} * {b!r}" for k, (c, b) in enumerate(zip(DESIGN_TERMS, beta)) if k != p)
        parts.append(f"SELECT '{t}' AS term, sum({t} * (y - ({fitted}))) AS value FROM z")
    return f"WITH z AS ({DESIGN_SQL}) " + " UNION ALL ".join(parts)


PARTIAL_RESIDUAL_SQL = _partial_residual_sql(PARTIAL_RESIDUAL_BETA)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the delay model; no rows or a singular design fails."""
    return regression.ols(_design(spark, data_dir))


# SQL: per-weekday intercepts a_d and the pooled slope b, from screened rows.
FIT_SQL = (
    "s AS (SELECT Distance / 1000.0 AS x, CAST(ArrDelay AS DOUBLE) AS y, DayOfWeek AS d, * "
    "FROM {source} WHERE " + SCREENED_SQL + "{extra}), "
    "g AS (SELECT d, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, avg(x) AS mx, avg(y) AS my "
    "FROM s GROUP BY d), "
    "slope AS (SELECT sum(sxy) / sum(sxx) AS b FROM g), "
    "a AS (SELECT d, my - (SELECT b FROM slope) * mx AS a FROM g), "
    "coef AS (SELECT 'x0' AS term, (SELECT a FROM a WHERE d = 1) AS estimate "
    "UNION ALL SELECT 'x1', (SELECT b FROM slope) "
    "UNION ALL SELECT 'x' || CAST(d AS VARCHAR), a - (SELECT a FROM a WHERE d = 1) FROM a WHERE d > 1) "
)
OLS_FIT_SQL = "WITH " + FIT_SQL.format(source="ontime", extra="") + "SELECT term, estimate FROM coef"


def coordinate_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic coordinate descent of the delay model, at most 11 sweeps, tolerance 0.001."""
    return regression.coordinate_descent(_design(spark, data_dir), DESCENT_TOLERANCE,
                                         DESCENT_MAX_SWEEPS)


def descent_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate descent run until its L1 change meets the tolerance."""
    return regression.coordinate_descent(_design(spark, data_dir), DESCENT_TOLERANCE,
                                         DESCENT_UNCAPPED_SWEEPS)


def fit_quality(design: DataFrame, beta, sums: dict) -> DataFrame:
    """Rows, residual and total sums of squares, RMSE and R² of coefficients from `ols_coefficients`."""
    n = int(sums["n"])
    ybar = float(sums[f"s_0_{len(DESIGN_TERMS)}"]) / n
    resid = F.col("y") - regression.predict(design, beta)
    out = design.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(resid * resid).alias("rss"),
                     F.sum((F.col("y") - F.lit(ybar)) * (F.col("y") - F.lit(ybar))).alias("tss"))
    return out.select("n", "rss", F.sqrt(F.col("rss") / F.col("n")).alias("rmse"), "tss",
                      (F.lit(1.0) - F.try_divide("rss", "tss")).alias("r2"))


def ols_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, residual and total sums of squares, RMSE and R² of the least-squares fit.

    One scan gives the coefficients; a second computes the residuals with them
    inlined as literals.
    """
    design = _design(spark, data_dir)
    return fit_quality(design, *regression.ols_coefficients(design))


OLS_FIT_QUALITY_SQL = "WITH " + FIT_SQL.format(source="ontime", extra="") + (
    ", fitted AS (SELECT s.y, a.a + (SELECT b FROM slope) * s.x AS yhat FROM s JOIN a ON s.d = a.d) "
    "SELECT count(*) AS n, sum((y - yhat) * (y - yhat)) AS rss, "
    "sqrt(sum((y - yhat) * (y - yhat)) / count(*)) AS rmse, "
    "sum((y - (SELECT avg(y) FROM s)) * (y - (SELECT avg(y) FROM s))) AS tss, "
    "1 - sum((y - yhat) * (y - yhat)) / sum((y - (SELECT avg(y) FROM s)) * (y - (SELECT avg(y) FROM s))) AS r2 "
    "FROM fitted")


def ols_fit_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay model fitted per carrier; a singular carrier gets null estimates."""
    return regression.ols_by(_design(spark, data_dir, keep=["UniqueCarrier"]), ["UniqueCarrier"])


def ols_fit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay model fitted per year; a singular year gets null estimates."""
    return regression.ols_by(_design(spark, data_dir, keep=["Year"]), ["Year"])


def _grouped_fit_sql(key: str) -> str:
    return (
        f"WITH s AS (SELECT {key} AS k, Distance / 1000.0 AS x, CAST(ArrDelay AS DOUBLE) AS y, "
        f"DayOfWeek AS d FROM ontime WHERE {SCREENED_SQL}), "
        "g AS (SELECT k, d, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, avg(x) AS mx, "
        "avg(y) AS my, count(*) AS c FROM s GROUP BY k, d), "
        "kk AS (SELECT k, sum(c) AS n, count(*) = 7 AND sum(sxx) > 1e-9 AS ok, "
        "sum(sxy) / nullif(sum(sxx), 0) AS b FROM g GROUP BY k), "
        "a AS (SELECT g.k, g.d, g.my - kk.b * g.mx AS a FROM g JOIN kk ON g.k = kk.k), "
        "t AS (SELECT k, 'x0' AS term, (SELECT a FROM a WHERE a.k = kk.k AND a.d = 1) AS e FROM kk "
        "UNION ALL SELECT k, 'x1', b FROM kk "
        "UNION ALL SELECT a.k, 'x' || CAST(a.d AS VARCHAR), a.a - "
        "(SELECT a1.a FROM a a1 WHERE a1.k = a.k AND a1.d = 1) FROM a WHERE a.d > 1) "
        f"SELECT kk.k AS {key}, t.term, CAST(kk.n AS BIGINT) AS n, "
        "CASE WHEN kk.ok THEN t.e END AS estimate "
        "FROM kk JOIN (SELECT * FROM t UNION ALL SELECT kk.k, 'x' || CAST(w AS VARCHAR), NULL "
        "FROM kk, range(2, 8) r(w) WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.k = kk.k AND g.d = w)) t "
        "ON kk.k = t.k"
    )


OLS_FIT_BY_CARRIER_SQL = _grouped_fit_sql("UniqueCarrier")
OLS_FIT_BY_YEAR_SQL = _grouped_fit_sql("Year")

# Columns carried through to each scored flight.
PREDICTION_KEEP = ("Year", "Month", "DayOfMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
                   "ArrDelay")


def delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every screened flight with its predicted arrival delay and residual.

    The coefficients come from one aggregate scan; scoring is a second, purely
    row-wise scan with them inlined as literals.
    """
    design = _design(spark, data_dir, keep=PREDICTION_KEEP)
    beta, _ = regression.ols_coefficients(design)
    predicted = regression.predict(design, beta)
    return design.select(*PREDICTION_KEEP, predicted.alias("predicted"),
                         (F.col("ArrDelay") - predicted).alias("residual"))


DELAY_PREDICTIONS_SQL = "WITH " + FIT_SQL.format(source="ontime", extra="") + (
    "SELECT Year, Month, DayOfMonth, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay, "
    "a.a + (SELECT b FROM slope) * s.x AS predicted, "
    "ArrDelay - (a.a + (SELECT b FROM slope) * s.x) AS residual FROM s JOIN a ON s.d = a.d")


def delay_model_holdout(spark: SparkSession, data_dir: str,
                        last_train_year: int = HOLDOUT_LAST_TRAIN_YEAR) -> DataFrame:
    """Fit on years up to `last_train_year`, then RMSE on those rows and on later years."""
    design = _design(spark, data_dir, keep=["Year"])
    train = F.col("Year") <= last_train_year
    beta, _ = regression.ols_coefficients(design.where(train))
    resid = F.col("y") - regression.predict(design, beta)
    sq = resid * resid
    out = design.agg(F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test"),
                     F.sum(F.when(train, sq)).alias("_sse_train"),
                     F.sum(F.when(~train, sq)).alias("_sse_test"))
    return out.select(
        "n_train", "n_test",
        F.sqrt(F.try_divide("_sse_train", "n_train")).alias("rmse_train"),
        F.sqrt(F.try_divide("_sse_test", "n_test")).alias("rmse_test"))


DELAY_MODEL_HOLDOUT_SQL = "WITH " + FIT_SQL.format(source="ontime", extra=" AND Year <= 2005") + (
    ", ev AS (SELECT Year, CAST(ArrDelay AS DOUBLE) AS y, Distance / 1000.0 AS x, DayOfWeek AS d "
    f"FROM ontime WHERE {SCREENED_SQL}), "
    "r AS (SELECT ev.Year, ev.y - (a.a + (SELECT b FROM slope) * ev.x) AS e FROM ev JOIN a ON ev.d = a.d) "
    "SELECT count(*) FILTER (WHERE Year <= 2005) AS n_train, count(*) FILTER (WHERE Year > 2005) AS n_test, "
    "sqrt(avg(e * e) FILTER (WHERE Year <= 2005)) AS rmse_train, "
    "sqrt(avg(e * e) FILTER (WHERE Year > 2005)) AS rmse_test FROM r")


def ols_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares delay model from the well-formed landed lines."""
    return regression.ols(_line_design(spark, data_dir))


OLS_DELAY_FIT_SQL = PARSED_LINES_SQL + ", " + FIT_SQL.format(source="parsed", extra="") + (
    "SELECT term, estimate FROM coef")


def descent_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate descent of the delay model from the landed lines, at most 11 sweeps."""
    return regression.coordinate_descent(_line_design(spark, data_dir), DESCENT_TOLERANCE,
                                         DESCENT_MAX_SWEEPS)


def descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and L1 change after every sweep of the descent on the landed lines."""
    return regression.descent_trace(_line_design(spark, data_dir), DESCENT_TOLERANCE,
                                    DESCENT_MAX_SWEEPS)



def wide_descent_fit(spark: SparkSession, data_dir: str, max_sweeps: int = DESCENT_MAX_SWEEPS) -> DataFrame:
    """Coordinate descent of the delay model with a dummy for every month and carrier but the first.

    Its predictors grow with the number of carriers, so their cross products are summed
    only within blocks. Carriers are those of the screened flights, as stored.
    """
    rows = ontime(spark, data_dir).where(screen_condition()).select("ArrDelay", "Distance", "DayOfWeek", "Month", "UniqueCarrier")
    # One name per carrier, of which there are as many as columns in the design.
    known = sorted(r[0] for r in rows.where("UniqueCarrier is not null").select("UniqueCarrier").distinct().collect())
    extra = [*dummies("Month", range(2, 13), "month"), *dummies("UniqueCarrier", known[1:], "carrier")]
    design = rows.select(*design_columns(), *extra)
    terms = [c for c in design.columns if c != RESPONSE]
    return regression.coordinate_descent(design, DESCENT_TOLERANCE, max_sweeps, mode="scan", terms=terms)
