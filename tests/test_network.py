"""Connections, correlated airports and the past week's delays against SQL and direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from tablestats.plans import model, network
from tests.conftest import assert_same_rows


def test_missed_connections_match_sql(spark, duck, sf_dir):
    assert_same_rows(network.missed_connections(spark, sf_dir), duck, network.MISSED_CONNECTIONS_SQL)


def test_correlations_match_sql(spark, duck, sf_dir):
    got = {(r.airport_a, r.airport_b): (r.days, r.correlation) for r in network.airport_delay_correlations(spark, sf_dir).collect()}
    want = {(a, b): (n, c) for a, b, n, c in duck.execute(network.AIRPORT_DELAY_CORRELATIONS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for pair, (days, correlation) in want.items():
        assert got[pair] == (days, correlation if correlation is None else pytest.approx(correlation, abs=1e-9)), pair


HISTORY_SQL = f"""WITH s AS ({model.DESIGN_SQL.replace('FROM ontime', ', Year, Origin, try_cast(Year || chr(45) || Month || chr(45) || DayOfMonth AS DATE) AS day FROM ontime')}),
d AS (SELECT Origin, day, sum(y) AS total, count(*) AS n FROM s GROUP BY ALL)
SELECT s.*, (SELECT sum(total) / sum(n) FROM d WHERE d.Origin = s.Origin AND d.day BETWEEN s.day - 7 AND s.day - 1) AS h FROM s"""


def test_history_holdout_equals_a_direct_fit(spark, duck, sf_dir):
    got = {r.model: r for r in network.delay_history_holdout(spark, sf_dir).collect()}
    rows = duck.execute(HISTORY_SQL).df()
    y, train = rows["y"].to_numpy(), (rows["Year"] <= 2005).to_numpy()
    plain = rows[list(model.DESIGN_TERMS)].to_numpy()
    past = np.column_stack([plain, rows["h"].fillna(0.0), rows["h"].notna()]).astype(float)
    for name, x in (("plain", plain), ("history", past)):
        error = y - x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        assert (got[name].n_train, got[name].n_test) == (train.sum(), (~train).sum())
        assert got[name].rmse_train == pytest.approx(np.sqrt((error[train] ** 2).mean()), rel=1e-8)
        assert got[name].rmse_test == pytest.approx(np.sqrt((error[~train] ** 2).mean()), rel=1e-8)
    known = model.delay_model_holdout(spark, sf_dir).first()
    assert tuple(got["plain"])[1:] == pytest.approx(tuple(known))
