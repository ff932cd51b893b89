"""Landed-line analyses against the same results stated in SQL on DuckDB."""

from __future__ import annotations

import pytest

from tablestats.plans import landed
from tests.conftest import assert_same_rows

CASES = [
    (landed.extract_fields, landed.EXTRACT_FIELDS_SQL),
    (landed.drop_header_lines, landed.DROP_HEADER_LINES_SQL),
    (landed.replace_missing_tokens, landed.REPLACE_MISSING_TOKENS_SQL),
    (landed.malformed_line_report, landed.MALFORMED_LINE_REPORT_SQL),
    (landed.file_line_audit, landed.FILE_LINE_AUDIT_SQL),
    (landed.origin_flight_counts, landed.ORIGIN_FLIGHT_COUNTS_SQL),
    (landed.origin_count_reconcile, landed.ORIGIN_COUNT_RECONCILE_SQL),
    (landed.origin_count_lookup, landed.ORIGIN_COUNT_LOOKUP_SQL),
    (landed.origin_delay_totals, landed.ORIGIN_DELAY_TOTALS_SQL),
    (landed.route_month_medians, landed.ROUTE_MONTH_MEDIANS_SQL),
    (landed.sfo_lines_export, landed.SFO_LINES_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)
