"""Typed-table analyses against the same results stated in SQL on DuckDB."""

from __future__ import annotations

import pytest

from tablestats.operators import summaries
from tablestats.plans import flights
from tests.conftest import assert_same_rows

CASES = [
    (flights.flights_by_origin, flights.FLIGHTS_BY_ORIGIN_SQL),
    (flights.departure_delay_by_origin, flights.DEPARTURE_DELAY_BY_ORIGIN_SQL),
    (flights.delay_profile_by_origin, flights.DELAY_PROFILE_BY_ORIGIN_SQL),
    (flights.median_delays_by_route, flights.MEDIAN_DELAYS_BY_ROUTE_SQL),
    (flights.route_key_labels, flights.ROUTE_KEY_LABELS_SQL),
    (flights.preview_origin_counts, flights.PREVIEW_ORIGIN_COUNTS_SQL),
    (flights.count_rows_summary, flights.COUNT_ROWS_SUMMARY_SQL),
    (flights.sfo_count_two_ways, flights.SFO_COUNT_TWO_WAYS_SQL),
    (flights.filter_origin_contains, flights.FILTER_ORIGIN_CONTAINS_SQL),
    (flights.sfo_sql_subset, flights.SFO_SQL_SUBSET_SQL),
    (flights.fill_delays_with_flags, flights.FILL_DELAYS_WITH_FLAGS_SQL),
    (flights.screen_model_rows, flights.SCREEN_MODEL_ROWS_SQL),
    (flights.screen_drop_reasons, flights.SCREEN_DROP_REASONS_SQL),
    (flights.carrier_month_report, flights.CARRIER_MONTH_REPORT_SQL),
    (flights.flights_by_route, flights.FLIGHTS_BY_ROUTE_SQL),
    (flights.flights_by_year_month, flights.FLIGHTS_BY_YEAR_MONTH_SQL),
    (flights.cancellation_by_code, flights.CANCELLATION_BY_CODE_SQL),
    (flights.top_routes_by_flights, flights.TOP_ROUTES_BY_FLIGHTS_SQL),
    (flights.delay_cause_totals, flights.DELAY_CAUSE_TOTALS_SQL),
    (flights.missing_value_profile, flights.MISSING_VALUE_PROFILE_SQL),
    (flights.duplicate_rows_by_file, flights.DUPLICATE_ROWS_BY_FILE_SQL),
    (flights.latest_flight_version, flights.LATEST_FLIGHT_VERSION_SQL),
    (flights.unknown_code_report, flights.UNKNOWN_CODE_REPORT_SQL),
    (flights.heavy_hitter_origins, flights.HEAVY_HITTER_ORIGINS_SQL),
    (flights.scaled_distance_udf, flights.SCALED_DISTANCE_UDF_SQL),
    (flights.reduce_delay_by_origin, flights.REDUCE_DELAY_BY_ORIGIN_SQL),
    (flights.group_median_udf, flights.GROUP_MEDIAN_UDF_SQL),
    (flights.batch_totals_udf, flights.BATCH_TOTALS_UDF_SQL),
    (flights.route_distance_conflicts, flights.ROUTE_DISTANCE_CONFLICTS_SQL),
    (flights.fold_table_udf, flights.FOLD_TABLE_UDF_SQL),
    (flights.fold_pairs_by_origin_udf, flights.FOLD_PAIRS_BY_ORIGIN_UDF_SQL),
    (flights.filter_rows_udf, flights.FILTER_ROWS_UDF_SQL),
    (flights.delay_by_departure_hour, flights.DELAY_BY_DEPARTURE_HOUR_SQL),
    (flights.carrier_on_time_rate, flights.CARRIER_ON_TIME_RATE_SQL),
    (flights.tail_number_quality, flights.TAIL_NUMBER_QUALITY_SQL),
    (flights.correction_delay_changes, flights.CORRECTION_DELAY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


def test_repeats_are_counted_without_whole_rows(spark):
    """Tasks keep a fingerprint of each row, and nulls in different columns stay different."""
    rows = spark.createDataFrame([("f", None, "x"), ("f", "x", None), ("f", "x", None), (None, None, None), (None, None, None)], "file string, a string, b string")
    got = summaries.repeated_rows_by(rows, "file")
    assert {tuple(r) for r in got.collect()} == {("f", 3, 2, 1), (None, 2, 1, 1)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [file" in plan and not any(f", {c}#" in line for line in plan.splitlines() if "Aggregate" in line for c in "ab")
