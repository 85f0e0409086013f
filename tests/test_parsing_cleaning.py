"""Parsing and cleaning on small invented rows, including awkward values."""

from __future__ import annotations

import pytest

from tablemine.functions.parse import parse_decimal, parse_grouped
from tablemine.functions.rowwise import round_half_up, skip_mean, strict_mean
from tablemine.operators import clean


def test_parse_decimal(spark):
    rows = [("1.5",), ("..",), ("1,200",), (" 2 ",), ("",), (None,), ("-3",), ("+4.25",), ("1e5",), ("5.",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_decimal("t")).collect()]
    assert got == [1.5, None, None, 2.0, None, None, -3.0, 4.25, None, None]


def test_white_space_around_decimals(spark):
    rows = [("\t2.5\r\n",), ("\x0b\f-3 \n",), ("1 2",), (" ",), ("\u00a04",), ("4\u0085",), ("4 \u2028",), ("7d",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_decimal("t")).collect()]
    assert got == [2.5, -3.0, None, None, None, None, None, None]


def test_a_filter_on_filled_decimals_reads_each_text_few_times(spark):
    df = spark.createDataFrame([("1.5", " 2"), ("..", "3"), ("4", "..")], "a string, b string")
    filled = clean.impute_median(clean.cast_numeric(df, ["a", "b"]), ["a", "b"], medians={"a": 7.0, "b": 8.0})
    kept = clean.drop_missing(filled, ["a", "b"], how="all")
    plan = kept._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "regexp_replace" not in plan and plan.count("rlike") <= 6
    assert [tuple(r) for r in kept.collect()] == [(1.5, 2.0), (7.0, 3.0), (4.0, 8.0)]


def test_parse_grouped(spark):
    rows = [("1,200",), ("1200",), ("1,20",), ("..",), ("17,116",), ("1,234,567",), ("12,3456",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_grouped("t")).collect()]
    assert got == [1200.0, 1200.0, None, None, 17116.0, 1234567.0, None]


def test_cast_numeric_thousands_opt_in(spark):
    df = spark.createDataFrame([("1.5",), ("..",), ("1,200",)], "t string")
    assert [r.t for r in clean.cast_numeric(df, ["t"]).collect()] == [1.5, None, None]
    assert [r.t for r in clean.cast_numeric(df, ["t"], thousands=",").collect()] == [None, None, 1200.0]


def test_replace_sentinel_only_exact_token(spark):
    df = spark.createDataFrame([("..", 1), (" ..", 2), ("...", 3), ("x", 4)], "a string, n int")
    got = [r.a for r in clean.replace_sentinel(df).orderBy("n").collect()]
    assert got == [None, " ..", "...", "x"]


def test_flag_and_drop_missing_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (None, None), (float("nan"), None)],
                               "a double, b double")
    flags = clean.flag_missing(df, ["a", "b"]).collect()
    assert [r.any_missing for r in flags] == [True, True, True, True]
    assert clean.drop_missing(df, ["a", "b"], how="all").count() == 2


def test_impute_median_lower_median_and_all_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)],
                               "x double, allnull double")
    out = clean.impute_median(df, ["x", "allnull"]).collect()
    assert sorted(r.x for r in out) == [1.0, 2.0, 2.0, 3.0, 4.0]
    assert all(r.allnull is None for r in out)
    again = clean.impute_median(clean.impute_median(df, ["x"]), ["x"]).collect()
    assert sorted(r.x for r in again) == [1.0, 2.0, 2.0, 3.0, 4.0]


def test_filter_at_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert clean.filter_at_median(df, "x").count() == 0
    df3 = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (9.0,)], "x double")
    assert clean.filter_at_median(df3, "x").count() == 2


def test_fill_constant_widens_integers(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "n int, g string")
    out = clean.fill_constant(df, {"n": 2.7, "g": "Medium"}).collect()
    assert [r.n for r in out] == [1.0, 2.7] and [r.g for r in out] == ["Medium", "x"]


def test_rename_rejects_absent_names(spark):
    df = spark.createDataFrame([(1,)], "`a.b` int")
    assert clean.rename_columns(df, {"a.b": "a_b"}).columns == ["a_b"]
    with pytest.raises(ValueError):
        clean.rename_columns(df, {"missing": "x"})


def test_row_means_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (1.0, 2.0, 3.0)], "a double, b double, c double")
    out = df.select(strict_mean(["a", "b", "c"]).alias("s"), skip_mean(["a", "b", "c"]).alias("k")).collect()
    assert out[0].s is None and out[0].k == 1.5 and out[1].s == 2.0 and out[1].k == 2.0
    vals = spark.createDataFrame([(0.575,), (2.675,), (-1.005,), (1.125,), (0.285,), (1.004,)], "x double")
    got = [r[0] for r in vals.select(round_half_up("x", 2)).collect()]
    # Ties are those of the shortest decimal, whatever the stored double's exact value.
    assert got == [0.58, 2.68, -1.01, 1.13, 0.29, 1.0]


def test_row_operators_and_scalar_fill(spark):
    df = spark.createDataFrame([(2.0, 3.0, None, "x"), (1.0, None, 4.0, None)], "a double, b double, c double, t string")
    out = clean.row_product(df, ["a", "b"], "p")
    out = clean.row_mean(out, ["a", "b", "c"], "m", skip_nulls=True)
    out = clean.log_transform(out, "a", "l").collect()
    assert [r.p for r in out] == [6.0, None] and [r.m for r in out] == [2.5, 2.5]
    assert abs(out[0].l - 1.0986122886681098) < 1e-12
    filled = clean.fill_constant(df, 0.0).collect()
    assert [r.b for r in filled] == [3.0, 0.0] and [r.t for r in filled] == ["x", None]
    assert [r.t for r in clean.fill_constant(df, "Medium").collect()] == ["x", "Medium"]


def test_impute_with_rank_tolerance(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "x double")
    vals = [r.x for r in clean.impute_median(df, ["x"], rel_error=0.25).collect()]
    (fill,) = [v for v in set(vals) if vals.count(v) == 2]
    assert len(vals) == 101 and 25 <= fill <= 75


def test_every_row_lands_in_clean_or_quarantine(spark, tmp_path):
    from tablemine.plans.areas import split_rows
    # Made up for this test: good, repeated, unparsable, out of range, unknown and empty rows.
    rows = [("A", "12.5"), ("A", "12.5"), ("A", "12.5"), ("A", ".."), ("B", "many"), ("B", "many"), ("C", "50"), ("A", "-3"), (None, None)]
    df = spark.createDataFrame(rows, "area string, below_national_line string")
    clean, bad = split_rows(df, spark.createDataFrame([("A",), ("B",)], "area string"), str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == [("A", ".."), ("A", "12.5"), (None, None)]
    got = sorted((r["area"], r["below_national_line"], ",".join(r["reasons"])) for r in bad.collect())
    assert got == [("A", "-3", "not_a_percentage"), ("A", "12.5", "repeat"), ("A", "12.5", "repeat"), ("B", "many", "not_a_number"),
                   ("B", "many", "not_a_number,repeat"), ("C", "50", "unknown_area")]
