"""CSV round trips with awkward headers and values, stages, and the restartable stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from tablemine.sources.files import read_csv, stage_table, write_csv, write_text_report


def test_csv_round_trip_awkward_names_and_values(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up country names with a comma, a quote, accents and doubled or trailing spaces.
    rows = [("Côte, North", "1.5", ".."), ('Say "hi"', None, "2"), ("Two  spaces ", "", "3.25")]
    schema = T.StructType([T.StructField("Country", T.StringType()),
                           T.StructField("Population Below $1.25 per Day", T.StringType()),
                           T.StructField("Multidimensional Poverty Index (MPI, HDRO)", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{d}/raw", line_sep="\r\n")
    raw = open([os.path.join(f"{d}/raw", f) for f in os.listdir(f"{d}/raw") if f.startswith("part")][0], "rb").read()
    assert b"\r\n" in raw
    declared = T.StructType([T.StructField("Country", T.StringType()),
                             T.StructField("Multidimensional Poverty Index (MPI, HDRO)", T.DoubleType())])
    back = read_csv(spark, f"{d}/raw", schema=declared, null_token="..",
                    header_names={"Country": "area", "Multidimensional Poverty Index (MPI, HDRO)": "mpi"})
    got = sorted((r.area, r.mpi) for r in back.collect())
    assert got == sorted([("Côte, North", None), ('Say "hi"', 2.0), ("Two  spaces ", 3.25)])
    text = read_csv(spark, f"{d}/raw", schema=schema).collect()
    assert sorted((r[1] for r in text), key=str) == sorted(["1.5", None, ""], key=str)


def test_read_rejects_missing_declared_column(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(spark.createDataFrame([("a",)], "x string"), f"{d}/f")
    try:
        read_csv(spark, f"{d}/f", schema=T.StructType([T.StructField("y", T.StringType())]))
    except ValueError:
        return
    raise AssertionError("a declared column absent from the header must be rejected")


def test_stage_keeps_schema_and_rows(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    back = stage_table(df, f"{d}/s")
    assert back.schema == df.schema and sorted(back.collect()) == sorted(df.collect())


def test_text_report_lines(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stats = spark.createDataFrame([("B", 2.0), ("A", 1.0)], "statistic string, value double")
    write_text_report(stats, f"{d}/r", "Title", order=["A", "B"])
    lines = [l for f in sorted(os.listdir(f"{d}/r")) if f.startswith("part") for l in open(f"{d}/r/{f}").read().splitlines()]
    assert lines == ["Title", "=====", "A: 1.0", "B: 2.0"]


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    from tablemine.plans.series_jobs import current_income_series
    from tablemine.sources import tables as tb
    from tablemine.streaming.latest_series import OUTPUT_COLS, current_from_store, run_latest_series_stream
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{d}/src"
    income = spark.read.parquet(tb.table_path(small_dir, tb.INCOME))
    parts = income.randomSplit([0.5, 0.5], seed=1)
    parts[1].write.parquet(f"{src}/b")
    run_latest_series_stream(spark, f"{src}/*", f"{d}/store", f"{d}/ckpt")
    parts[0].write.parquet(f"{src}/a")
    run_latest_series_stream(spark, f"{src}/*", f"{d}/store", f"{d}/ckpt")
    run_latest_series_stream(spark, f"{src}/*", f"{d}/store", f"{d}/ckpt")
    got = current_from_store(spark, f"{d}/store", income.schema)
    want = current_income_series(income).select(*OUTPUT_COLS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    from tablemine.sources.keyed_store import next_batch, read_store, upsert
    store = str(tmp_path / "store")
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, v int")
    greatest = lambda df: df.groupBy("k").max("v").toDF("k", "v")
    upsert(store, rows([(str(i), i) for i in range(500)]), "k", next_batch(spark, store), greatest)
    late = rows([("7", 1000), ("8", 1)])
    for _ in range(2):  # The second time stands for a replay after a failure.
        upsert(store, late, "k", 1, greatest)
        assert len([f for f in os.listdir(f"{store}/batch_1") if f.startswith("__bucket=")]) <= 2
    upsert(store, rows([("7", 1000)]), "k", next_batch(spark, store), greatest)
    assert sorted(os.listdir(store)) == ["batch_0", "batch_1"]
    assert dict(map(tuple, read_store(spark, store, late.schema).collect())) == {str(i): 1000 if i == 7 else i for i in range(500)}
