"""Approximate summaries checked against exact answers within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tablestats.plans import flights


def _within_rank(values: np.ndarray, v: float, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    below = int((values < v).sum())
    above = int((values > v).sum())
    return below <= (q + eps) * n and above <= (1 - q + eps) * n


def test_approx_delay_quantiles(spark, duck, sf_dir):
    exact = defaultdict(list)
    for c, d in duck.execute("SELECT UniqueCarrier, ArrDelay FROM ontime WHERE ArrDelay IS NOT NULL").fetchall():
        exact[c].append(d)
    got = defaultdict(dict)
    for r in flights.approx_delay_quantiles(spark, sf_dir).collect():
        got[r.UniqueCarrier][round(r.q, 2)] = r.arr_delay
    assert set(got) == set(exact)
    for c, qs in got.items():
        vals = np.array(exact[c], dtype=float)
        assert sorted(qs) == [round(0.1 * k, 2) for k in range(1, 10)]
        ordered = [qs[q] for q in sorted(qs)]
        assert ordered == sorted(ordered)
        assert all(_within_rank(vals, v, q) for q, v in qs.items())


def test_approx_route_medians(spark, duck, sf_dir):
    key = ("concat_ws('-', coalesce(UniqueCarrier, 'NA'), coalesce(CAST(Month AS VARCHAR), 'NA'), "
           "coalesce(Origin, 'NA'), coalesce(Dest, 'NA'))")
    arr, dep = defaultdict(list), defaultdict(list)
    keys = set()
    for k, a, d in duck.execute(f"SELECT {key}, ArrDelay, DepDelay FROM ontime").fetchall():
        keys.add(k)
        if a is not None:
            arr[k].append(a)
        if d is not None:
            dep[k].append(d)
    rows = flights.approx_route_medians(spark, sf_dir).collect()
    assert {r.route_key for r in rows} == keys
    for r in rows:
        for v, vals in ((r.median_arr, arr[r.route_key]), (r.median_dep, dep[r.route_key])):
            if not vals:
                assert v is None
            else:
                assert _within_rank(np.array(vals, dtype=float), v, 0.5)


def test_approx_distinct_tails(spark, duck, sf_dir):
    exact = dict(duck.execute(
        "SELECT UniqueCarrier, count(DISTINCT TailNum) FROM ontime GROUP BY UniqueCarrier").fetchall())
    got = {r.UniqueCarrier: r.tails for r in flights.approx_distinct_tails(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n
        assert (got[c] == 0) == (n == 0)


def test_heavy_hitters_bounds(spark, duck, sf_dir):
    counts = dict(duck.execute("SELECT Origin, count(*) FROM ontime GROUP BY Origin").fetchall())
    total = sum(counts.values())
    got = {r.Origin: r.flights for r in flights.heavy_hitter_origins(spark, sf_dir).collect()}
    for o, c in counts.items():
        if c >= 0.02 * total:
            assert o in got
        if c < 0.015 * total:
            assert o not in got
    for o, f in got.items():
        assert abs(f - counts[o]) <= 0.005 * total


def test_subset_preview_rows_come_from_the_subset(spark, duck, sf_dir):
    subset = duck.execute(flights.SFO_SQL_SUBSET_SQL).fetchall()
    rows = [tuple(r) for r in flights.sfo_subset_preview(spark, sf_dir).collect()]
    assert len(rows) == min(5, len(subset))
    for r in set(rows):
        assert rows.count(r) <= subset.count(r)
