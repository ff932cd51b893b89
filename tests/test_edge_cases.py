"""Edge cases on small rows built here; every flight and line below is made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestats.functions.keys import route_key
from tablestats.operators import clean, custom, regression, summaries
from tablestats.operators.normal_equations import SingularDesign
from tablestats.plans import files
from tablestats.plans.flights import distance_conflicts
from tablestats.plans.model import screened_design
from tablestats.schema import FLIGHT_FIELDS, flight_schema, lines_schema
from tablestats.sources.parquet import write_parquet
from tablestats.sources.text import format_typed_lines, read_landed_lines, read_lines


def _line(**over):
    base = {n: "1" for n in FLIGHT_FIELDS}
    base.update({"UniqueCarrier": "DL", "TailNum": "N1", "Origin": "SFO", "Dest": "PHL",
                 "CancellationCode": "NA", "DayOfWeek": "3"})
    base.update({k: str(v) for k, v in over.items()})
    return ",".join(base[n] for n in FLIGHT_FIELDS)


def _lines(spark, values, file_name="f1.csv"):
    rows = [(file_name, i + 1, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, lines_schema())


def _flights(spark, rows):
    full = [{n: r.get(n) for n in FLIGHT_FIELDS} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in FLIGHT_FIELDS) for r in full], flight_schema())


def test_headers_dropped_wherever_they_are(spark):
    header = ",".join(FLIGHT_FIELDS)
    a = _lines(spark, [header, _line(), header, _line()], "a.csv")
    b = _lines(spark, [_line(), _line()], "b.csv")
    out = clean.drop_headers(a.unionByName(b))
    assert out.count() == 4
    assert sorted((r.file_name, r.line_no) for r in out.collect()) == [
        ("a.csv", 2), ("a.csv", 4), ("b.csv", 1), ("b.csv", 2)]


def test_missing_tokens_whole_fields_only(spark):
    lines = _lines(spark, ["NA,NA,NA,NAS,BNA,NA", "x,NA\r", "NA"])
    got = [r.value for r in clean.replace_missing(lines).orderBy("line_no").collect()]
    assert got == ["-9999,-9999,-9999,NAS,BNA,-9999", "x,NA\r", "-9999"]


def test_malformed_reasons(spark):
    values = [
        "",                                              # blank
        "1,2,3",                                         # too few fields
        _line() + ",extra",                              # too many fields
        _line(Month="x"),                                # text in an integer field
        _line(Distance="2147483648"),                    # past 32 bits
        _line(Distance=" 5"),                            # spaces are not digits
        _line(LateAircraftDelay="5\r"),                  # trailing carriage return
        _line(LateAircraftDelay="NA\r"),
        _line(Distance="-2147483648"),                   # smallest 32-bit value: fine
        _line(Distance="0000000000007"),                 # long but small: fine
        _line(UniqueCarrier="NA", CancellationCode="A"), # text fields are free
    ]
    out = {r.line_no: r.reason for r in clean.malformed_lines(_lines(spark, values)).collect()}
    assert out == {1: "blank", 2: "field_count", 3: "field_count", 4: "bad_integer",
                   5: "bad_integer", 6: "bad_integer", 7: "bad_integer", 8: "bad_integer"}
    typed = clean.parse_lines(_lines(spark, values)).collect()
    assert sorted(r.Distance for r in typed) == [-2147483648, 1, 7]
    assert {r.CancellationCode for r in typed} == {None, "A"}
    assert [r.UniqueCarrier for r in typed].count(None) == 1


def test_extract_fields_past_the_end_is_null(spark):
    out = clean.extract_fields(_lines(spark, ["a,b", ""]), {"second": 1, "seventeenth": 16})
    rows = sorted(out.collect(), key=lambda r: r.line_no)
    assert (rows[0].second, rows[0].seventeenth) == ("b", None)
    assert (rows[1].second, rows[1].seventeenth) == (None, None)


def test_sentinel_load_has_no_nulls(spark):
    typed = clean.parse_lines(_lines(spark, [_line(ArrDelay="NA", TailNum="NA")]), sentinel=-9999)
    r = typed.first()
    assert r.ArrDelay == -9999 and r.TailNum == "-9999" and r.CancellationCode == "-9999"


def test_delay_totals_and_substring_filters(spark):
    df = _flights(spark, [{"Origin": "SFO", "DepDelay": 10}, {"Origin": "SFO"},
                          {"Origin": "SFO", "DepDelay": -4}, {"Origin": "XSFO"},
                          {"Origin": "sfo"}, {"Origin": "SFO "}])
    out = summaries.sum_count_by(df, ["Origin"], "DepDelay", rows="flights")
    sfo = out.where("Origin = 'SFO'").first()
    assert (sfo.flights, sfo.total, sfo.n, sfo.mean) == (3, 6, 2, 3.0)
    assert out.where("Origin = 'sfo'").first().mean is None
    assert clean.filter_contains(df, "Origin", "SFO").count() == 5
    assert clean.filter_equals(df, "Origin", "SFO").count() == 3


def test_medians_even_separate_and_empty_groups(spark):
    df = _flights(spark, [
        {"UniqueCarrier": "AA", "ArrDelay": 1}, {"UniqueCarrier": "AA", "ArrDelay": 2},
        {"UniqueCarrier": "DL", "ArrDelay": 1}, {"UniqueCarrier": "DL", "ArrDelay": 3, "DepDelay": 10},
        {"UniqueCarrier": "DL", "DepDelay": 20},
        {"UniqueCarrier": "WN", "DepDelay": 5},
    ])
    got = {r.UniqueCarrier: (r.m_arr, r.m_dep) for r in summaries.median_by(
        df, ["UniqueCarrier"], {"m_arr": "ArrDelay", "m_dep": "DepDelay"}).collect()}
    assert got == {"AA": (1.5, None), "DL": (2.0, 15.0), "WN": (None, 5.0)}
    udf = {r.UniqueCarrier: r.m for r in custom.apply_groups(
        df, ["UniqueCarrier"], "ArrDelay", custom.weighted_median, "m").collect()}
    assert udf == {"AA": 1.5, "DL": 2.0, "WN": None}


def test_route_key_format(spark):
    df = _flights(spark, [{"UniqueCarrier": "DL", "Month": 8, "Origin": "PHL", "Dest": None},
                          {"UniqueCarrier": "K4", "Month": 12, "Origin": "SFO ", "Dest": "sfo"}])
    assert sorted(r[0] for r in df.select(route_key()).collect()) == ["DL-8-PHL-NA", "K4-12-SFO -sfo"]


def test_screen_bounds_are_strict(spark):
    df = _flights(spark, [{"ArrDelay": d, "Distance": 100, "DayOfWeek": 1} for d in (-30, -29, 719, 720)]
                  + [{"ArrDelay": 5, "Distance": None, "DayOfWeek": 1},
                     {"ArrDelay": 5, "Distance": 100, "DayOfWeek": None}])
    assert sorted(r.ArrDelay for r in clean.screen(df).collect()) == [-29, 719]


def test_design_encoding_and_unknown_weekday(spark):
    df = _flights(spark, [{"ArrDelay": 3, "Distance": 500, "DayOfWeek": 1},
                          {"ArrDelay": 4, "Distance": 500, "DayOfWeek": 7}])
    rows = sorted(tuple(r) for r in screened_design(df).collect())
    assert rows == [(1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0),
                    (1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 4.0)]
    bad = _flights(spark, [{"ArrDelay": 3, "Distance": 500, "DayOfWeek": 8}])
    with pytest.raises(Exception, match="unknown DayOfWeek"):
        screened_design(bad).collect()


def _exact_rows(spark, weekdays=range(1, 8)):
    rows = []
    for d in weekdays:
        for dist in (1000, 2000):
            y = 2 + 3 * dist / 1000 + (4 if d == 7 else 0)
            rows.append({"ArrDelay": int(y), "Distance": dist, "DayOfWeek": d})
    return _flights(spark, rows)


def test_exact_fit_and_singular_designs(spark):
    design = screened_design(_exact_rows(spark))
    est = {r.term: r.estimate for r in regression.ols(design).collect()}
    want = {"x0": 2, "x1": 3, "x2": 0, "x3": 0, "x4": 0, "x5": 0, "x6": 0, "x7": 4}
    assert est == pytest.approx(want, abs=1e-9)
    no_sunday = screened_design(_exact_rows(spark, range(1, 7)))
    with pytest.raises(Exception, match="all zeros"):
        regression.ols(no_sunday).collect()
    with pytest.raises(Exception, match="no rows"):
        regression.ols(design.where("y > 1000")).collect()
    with pytest.raises(Exception, match="all zeros"):
        regression.coordinate_descent(no_sunday).collect()
    one_distance = screened_design(_exact_rows(spark).where("Distance = 1000"))
    with pytest.raises(Exception, match="linearly dependent"):
        regression.ols(one_distance).collect()


def test_grouped_fit_gives_nulls_for_a_singular_group(spark):
    good = _exact_rows(spark).withColumn("g", F.lit("good"))
    bad = _exact_rows(spark, range(1, 7)).withColumn("g", F.lit("bad"))
    design = screened_design(good.unionByName(bad), keep=["g"])
    out = {(r.g, r.term): (r.n, r.estimate) for r in regression.ols_by(design, ["g"]).collect()}
    assert out[("good", "x7")][1] == pytest.approx(4.0)
    assert all(out[("bad", f"x{k}")] == (12, None) for k in range(8))


def test_descent_modes_and_gram_methods_agree(spark, sf_dir):
    design = screened_design(spark.read.parquet(f"{sf_dir}/ontime.parquet")).limit(3000)
    design = design.persist()
    by_gram = {r.term: r for r in regression.coordinate_descent(design, max_sweeps=3).collect()}
    by_scan = {r.term: r for r in regression.coordinate_descent(design, max_sweeps=3, mode="scan").collect()}
    for t, r in by_gram.items():
        assert by_scan[t].estimate == pytest.approx(r.estimate, rel=1e-9)
        assert by_scan[t].sweeps == r.sweeps == 3
    expr = {(r.i, r.j): r.value for r in regression.gram(design).collect()}
    arrow = {(r.i, r.j): r.value for r in regression.gram(design, method="arrow").collect()}
    assert expr.keys() == arrow.keys() and len(expr) == 81
    for k, v in expr.items():
        assert arrow[k] == pytest.approx(v, rel=1e-9, abs=1e-9)
    design.unpersist()


def test_caller_functions_do_not_depend_on_partitioning(spark):
    rows = [{"Origin": o, "DepDelay": d, "Distance": d} for o, d in
            [("A", 1), ("A", None), ("B", 5), ("A", 7), ("C", None), ("B", -2)] * 50]
    df = _flights(spark, rows)
    want = {"A": 400, "B": 150, "C": None}
    for parts in (1, 7):
        got = {r.Origin: r.total for r in custom.reduce_rows(
            df.repartition(parts), ["Origin"], "DepDelay", lambda a, b: a + b, "total").collect()}
        assert got == want
    scaled = custom.map_rows(df, lambda d: d / 1000.0, ["Distance"], "scaled", keep=["Distance"])
    assert all((r.scaled is None) == (r.Distance is None) for r in scaled.collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        def per_block(batch):
            import pyarrow as pa
            import pyarrow.compute as pc
            total = pc.sum(batch.column(0), min_count=1).as_py()
            return pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64()),
                                               pa.array([total], pa.int64())], names=["n", "total"])
        out = custom.map_batches(df.select("DepDelay"), per_block, "n long, total long").agg(
            F.sum("n"), F.sum("total")).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert tuple(out) == (300, 550)


def test_preview_and_top_with_ties(spark):
    df = spark.createDataFrame([("B", 3), ("A", 3), ("C", 1)], "Origin string, n long")
    assert summaries.preview(df, 5, [F.col("Origin")]).count() == 3
    top = summaries.top_with_ties(df, 1, F.col("n").desc()).collect()
    assert sorted(r.Origin for r in top) == ["A", "B"] and {r.rank for r in top} == {1}


def test_latest_versions_collapse_and_are_idempotent(spark):
    from datetime import datetime

    def row(delay, at):
        return Row(k=1, v=delay, at=datetime(2000, 1, 1, at))

    df = spark.createDataFrame([row(5, 1), row(5, 1), row(7, 2), row(8, 2), row(9, 0)])
    out = summaries.latest_versions(df, ["k"], "at")
    assert sorted(r.v for r in out.collect()) == [7, 8]
    again = summaries.latest_versions(out, ["k"], "at")
    assert sorted(r.v for r in again.collect()) == [7, 8]


def test_missing_profile_and_case_counts(spark):
    df = _flights(spark, [{"ArrDelay": None, "TailNum": ""}, {"ArrDelay": 1, "TailNum": None}])
    prof = {r.column_name: (r.nulls, r.rows) for r in summaries.missing_profile(df).collect()}
    assert prof["ArrDelay"] == (1, 2) and prof["TailNum"] == (1, 2) and prof["Year"] == (2, 2)
    reasons = summaries.case_counts(df, F.when(F.col("ArrDelay").isNull(), "missing").otherwise("kept"),
                                    ["missing", "kept", "other"])
    assert {r.reason: r.rows for r in reasons.collect()} == {"missing": 1, "kept": 1, "other": 0}


def test_existing_path_is_an_error(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    df = spark.range(3)
    write_parquet(df, out)
    with pytest.raises(Exception, match="already exists"):
        write_parquet(df, out)
    write_parquet(df, out, mode="overwrite")


def test_typed_text_round_trip(spark):
    df = _flights(spark, [{"Year": 2001, "CancellationCode": "A", "ArrDelay": -5}])
    line = format_typed_lines(df).first().value
    assert line.split(",")[0] == "2001" and line.split(",")[14] == "-5"
    assert line.split(",")[22] == "A" and line.count("NA") == 26


def test_line_numbers_across_file_splits(spark):
    root = tempfile.mkdtemp(prefix="run-lines-")
    os.makedirs(os.path.join(root, "y"))
    with open(os.path.join(root, "y", "big.csv"), "w") as f:
        f.write("".join(f"{i},{'x' * (i % 50)}\n" for i in range(1, 5001)))
    with open(os.path.join(root, "small.csv"), "w") as f:
        f.write("a\n\nb\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_landed_lines(spark, root)
        blocks = read_lines(spark, root).rdd.getNumPartitions()
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 10
    big = sorted((r.line_no, r.value) for r in rows if r.file_name == "y/big.csv")
    assert [n for n, _ in big] == list(range(1, 5001))
    assert all(v.split(",")[0] == str(n) for n, v in big)
    small = sorted((r.line_no, r.value) for r in rows if r.file_name == "small.csv")
    assert small == [(1, "a"), (2, ""), (3, "b\r")]


def test_distance_conflicts_name_pairs_with_several_distances(spark):
    rows = [("SFO", "PHL", 2521), ("SFO", "PHL", 2521), ("SFO", "PHL", 2520), ("PHL", "SFO", 2521), ("SFO", "LAX", 337), ("SFO", "LAX", None)]
    flights = _flights(spark, [dict(Origin=o, Dest=d, Distance=n) for o, d, n in rows])
    assert [tuple(r) for r in distance_conflicts(flights).collect()] == [("SFO", "PHL", 3, 2, 2520, 2521)]


def test_large_integers_stay_exact_next_to_nulls(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(big, big), (big - 1, 5), (None, None), (None, 7)], "k long, v long").coalesce(1)
    out = custom.apply_groups(df, ["k"], "v", lambda v, n: int(v.max()), "top", T.LongType())
    assert {tuple(r) for r in out.collect()} == {(big, big), (big - 1, 5), (None, 7)}
    design = df.select("k", F.lit(1.0).alias("x0"), F.lit(2.0).alias("y")).coalesce(1)
    fits = regression.ols_by(design, ["k"], ["x0"], "y").collect()
    assert {(r.k, r.n, r.estimate) for r in fits} == {(big, 1, 2.0), (big - 1, 1, 2.0), (None, 2, 2.0)}


def test_load_quarantines_lines_under_their_files_own_names(spark):
    root = tempfile.mkdtemp(prefix="landing zone-")
    names = ["a b.csv", "c+d.csv", "e%20f.csv"]
    for i, name in enumerate(names):
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join([",".join(FLIGHT_FIELDS), *[_line()] * i, "1,2,3", _line(), ""]))
    out = tempfile.mkdtemp(prefix="loaded-")
    result = files.ingest_landed_files(spark, root, out)
    assert spark.read.parquet(result.table).count() == 6
    bad = spark.read.parquet(result.quarantine)
    assert bad.columns == ["file_name", "line_no", "value", "reason"]
    assert {tuple(r) for r in bad.collect()} == {(name, i + 2, "1,2,3", "field_count") for i, name in enumerate(names)}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        files.ingest_landed_files(spark, root, out)


def test_counts_are_checked_against_the_row_count(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert {tuple(r) for r in summaries.checked_counts(df, ["k"]).collect()} == {("a", 2), (None, 1)}
    assert [tuple(r) for r in summaries.reconcile_counts(df, ["k"]).collect()] == [(3, 3, True)]
    assert [tuple(r) for r in summaries.reconcile_counts(df.limit(0), ["k"]).collect()] == [(0, 0, True)]


@pytest.mark.parametrize("column", ["x1", "y"])
def test_fits_refuse_nan(spark, column):
    design = screened_design(_exact_rows(spark))
    spoilt = design.withColumn(column, F.when(F.col("x7") == 1, F.lit(float("nan"))).otherwise(F.col(column)))
    for fit in (regression.ols, regression.coordinate_descent):
        with pytest.raises(Exception, match="NaN"):
            fit(spoilt).collect()
