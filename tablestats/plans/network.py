"""How delays spread: missed connections, airports with their bad days together, and the past week as a predictor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.functions.design import DESIGN_TERMS, RESPONSE
from tablestats.operators import regression
from tablestats.operators.summaries import latest_versions
from tablestats.plans.model import HOLDOUT_LAST_TRAIN_YEAR, screened_design
from tablestats.plans.tables import ontime
from tablestats.schema import FLIGHT_KEY
from tablestats.sources.parquet import written

DATE = ("Year", "Month", "DayOfMonth")
#: Planned minutes between arrival and departure that make a connection.
SHORTEST, LONGEST = 30, 120
#: Days before a flight that count as its airport's recent past.
PAST_DAYS = 7


def _minutes(clock: str) -> Column:
    """Minutes since midnight of a time written as hhmm."""
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned connections per carrier and airport, and those whose onward flight left before the arrival.

    Pairs meet by carrier, day, airport and slot of departure. A slot is as long as the span of
    departures that an arrival connects to, so each arrival looks into two slots and not at the whole day.
    """
    flights = written(latest_versions(ontime(spark, data_dir), FLIGHT_KEY, "loaded_at")
                      .select("UniqueCarrier", *DATE, "Origin", "Dest", "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay"), "latest-flights")
    slot = lambda minute: F.floor(minute / (LONGEST - SHORTEST + 1))
    planned = _minutes("CRSArrTime")
    arriving = flights.where("ArrDelay is not null and CRSArrTime > CRSDepTime").select(
        "UniqueCarrier", *DATE, F.col("Dest").alias("airport"), planned.alias("_due"), (planned + F.col("ArrDelay")).alias("_landed"),
        F.explode(F.array_distinct(F.array(slot(planned + SHORTEST), slot(planned + LONGEST)))).alias("_slot"))
    leaving = flights.where("DepDelay is not null").select(
        "UniqueCarrier", *DATE, F.col("Origin").alias("airport"), _minutes("CRSDepTime").alias("_planned"),
        (_minutes("CRSDepTime") + F.col("DepDelay")).alias("_left"), slot(_minutes("CRSDepTime")).alias("_slot"))
    pairs = arriving.join(leaving, ["UniqueCarrier", *DATE, "airport", "_slot"]).where((F.col("_planned") - F.col("_due")).between(SHORTEST, LONGEST))
    return (pairs.groupBy("UniqueCarrier", "airport").agg(F.count("*").alias("connections"), F.count_if(F.col("_left") < F.col("_landed")).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))


MISSED_CONNECTIONS_SQL = (
    f"WITH v AS (SELECT *, max(loaded_at) OVER (PARTITION BY {', '.join(FLIGHT_KEY)}) AS latest FROM ontime), "
    "f AS (SELECT DISTINCT *, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arr FROM v WHERE loaded_at = latest), "
    "p AS (SELECT i.UniqueCarrier, i.Dest AS airport, o.dep + o.DepDelay < i.arr + i.ArrDelay AS missed FROM f i JOIN f o "
    "ON i.UniqueCarrier = o.UniqueCarrier AND i.Year = o.Year AND i.Month = o.Month AND i.DayOfMonth = o.DayOfMonth AND i.Dest = o.Origin "
    "AND o.dep BETWEEN i.arr + 30 AND i.arr + 120 WHERE i.ArrDelay IS NOT NULL AND i.CRSArrTime > i.CRSDepTime AND o.DepDelay IS NOT NULL) "
    "SELECT UniqueCarrier, airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed, "
    "count(*) FILTER (WHERE missed) / count(*) AS missed_share FROM p GROUP BY ALL")


def airport_delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the mean daily departure delays of every two airports over the days on which both have one."""
    days = ontime(spark, data_dir).groupBy(*DATE, "Origin").agg(F.avg("DepDelay").alias("delay")).where("delay is not null")
    days = written(days, "airport-days")
    a = days.select(*DATE, F.col("Origin").alias("airport_a"), F.col("delay").alias("_a"))
    b = days.select(*DATE, F.col("Origin").alias("airport_b"), F.col("delay").alias("_b"))
    # Spark's own correlation fails where a delay never varies.
    correlation = F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b"))
    constant = (F.min("_a") == F.max("_a")) | (F.min("_b") == F.max("_b"))
    return (a.join(b, list(DATE)).where(F.col("airport_a") < F.col("airport_b")).groupBy("airport_a", "airport_b")
            .agg(F.count("*").alias("days"), F.when(~constant, correlation).alias("correlation")))


AIRPORT_DELAY_CORRELATIONS_SQL = (
    "WITH d AS (SELECT Year, Month, DayOfMonth, Origin, avg(DepDelay) AS delay FROM ontime GROUP BY ALL HAVING count(DepDelay) > 0) "
    "SELECT a.Origin AS airport_a, b.Origin AS airport_b, count(*) AS days, CASE WHEN min(a.delay) < max(a.delay) AND min(b.delay) < max(b.delay) "
    "THEN corr(a.delay, b.delay) END AS correlation FROM d a JOIN d b USING (Year, Month, DayOfMonth) WHERE a.Origin < b.Origin GROUP BY ALL")


def with_past_delay(flights: DataFrame, days: int = PAST_DAYS) -> DataFrame:
    """Flights with `h`, the mean `y` of their `Origin` on the days before theirs, and `f`, 1 where there is one (else both are 0).

    Each airport's days are added up first and then handed to the days after them, so a flight
    meets one row. An impossible date has no past and is no other flight's past.
    """
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", *DATE))
    dated = flights.withColumn("_date", date)
    past = (dated.where("_date is not null").groupBy("Origin", "_date").agg(F.sum(RESPONSE).alias("_sum"), F.count(RESPONSE).alias("_n"))
            .select(F.col("Origin").alias("_origin"), "_sum", "_n", F.explode(F.sequence(F.date_add("_date", 1), F.date_add("_date", days))).alias("_later"))
            .groupBy("_origin", "_later").agg((F.sum("_sum") / F.sum("_n")).alias("_mean")))
    met = dated.join(past, (F.col("Origin") == F.col("_origin")) & (F.col("_date") == F.col("_later")), "left")
    return met.select(*flights.columns, F.coalesce("_mean", F.lit(0.0)).alias("h"), F.col("_mean").isNotNull().cast("double").alias("f"))


def delay_history_holdout(spark: SparkSession, data_dir: str, last_train_year: int = HOLDOUT_LAST_TRAIN_YEAR) -> DataFrame:
    """Error on later years of the delay model without and with the origin's delays of the past week."""
    flights = screened_design(ontime(spark, data_dir), [*DATE, "Origin"])
    rows = written(with_past_delay(flights).select("Year", *DESIGN_TERMS, "h", "f", RESPONSE), "delay-history")
    train = F.col("Year") <= last_train_year
    out = None
    for model, terms in (("plain", DESIGN_TERMS), ("history", (*DESIGN_TERMS, "h", "f"))):
        beta, _ = regression.ols_coefficients(rows.where(train), terms)
        error = F.col(RESPONSE) - regression.predict(rows, beta, terms)
        result = rows.agg(F.lit(model).alias("model"), F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test"),
                          F.sqrt(F.avg(F.when(train, error * error))).alias("rmse_train"), F.sqrt(F.avg(F.when(~train, error * error))).alias("rmse_test"))
        out = result if out is None else out.unionByName(result)
    return out
