"""Monthly releases of the income series, each a table of its own that later publications never change."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine import session
from tablemine.sources import tables as tb
from tablemine.sources.snapshots import SnapshotStore

MICROS_A_DAY = 86_400_000_000
NEW, REVISED = "new", "revised"


def utc_month(moment: str) -> Column:
    """The calendar month of a timestamp as ``YYYY-MM`` in UTC, whatever the session's time zone is."""
    days = F.floor(F.unix_micros(moment) / MICROS_A_DAY).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def release_history(versions: DataFrame) -> DataFrame:
    """The versions that any release holds, with the releases ``first`` to before ``until`` (NULL: to the last) that hold each.

    ``change`` says what the first of these releases did to the code: ``new`` or ``revised``.
    """
    columns = [c for c in versions.columns if c != "published_at"]
    latest = versions.groupBy("area_code", utc_month("published_at").alias("first")).agg(F.max(F.struct("published_at", *columns)).alias("row"))
    code = Window.partitionBy("area_code").orderBy("first")
    change = F.when(F.lag("first").over(code).isNull(), NEW).otherwise(REVISED)
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in versions.columns], "first", F.lead("first").over(code).alias("until"), change.alias("change"))


def _held(month: str | Column) -> Column:
    return (F.col("first") <= month) & (F.col("until").isNull() | (F.col("until") > month))


def release_of(history: DataFrame, month: str) -> DataFrame:
    """The rows of one release; ``change`` is NULL where the version is that of the release before."""
    return history.where(_held(month)).withColumn("change", F.when(F.col("first") == month, F.col("change"))).drop("first", "until")


def _release_numbers(history: DataFrame, months: list[str]) -> dict[str, dict]:
    """What the release of each month holds, from one pass over the history."""
    value, month = F.col("income_ineq_2021"), F.col("month")
    held = history.select("first", "until", "change", value, F.explode(F.array(*map(F.lit, months))).alias("month")).where(_held(month))
    changed = F.col("first") == month
    numbers = held.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_areas"), F.count_if(changed & (F.col("change") == NEW)).alias("n_new"),
        F.count_if(changed & (F.col("change") == REVISED)).alias("n_revised"), F.avg(F.when(~F.isnan(value), value)).alias("mean_2021"))
    # One row per month.
    return {row.pop("month"): row for row in (r.asDict() for r in numbers.collect())}


def release_series(income: DataFrame, store: SnapshotStore) -> list[dict]:
    """Publish one release for each month in which ``income`` has publications, and return their numbers in order.

    Every version is dealt to its area code once, for all releases, and each release is then a plain selection.  The mark
    of a release covers all rows published until then, so a rerun keeps every finished release whose rows are still the
    same, goes on behind the last of them, and later publications leave earlier releases alone.
    """
    spark, columns = income.sparkSession, income.columns
    folder = session.fresh_path(spark, "release_history")
    published = income.where(F.col("published_at").isNotNull() & F.col("area_code").isNotNull())
    digests = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    # One row per month.
    marks = sorted(published.groupBy(utc_month("published_at").alias("month")).agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), *digests).alias("mark")).collect())

    history, numbers, mark, releases = None, {}, "", []

    def build(month: str) -> DataFrame:
        nonlocal history, numbers
        if history is None:
            release_history(published).write.parquet(folder, compression="zstd")
            history = spark.read.parquet(folder)
            numbers = _release_numbers(history, [m for m, _ in marks if m >= month])
        return release_of(history, month)

    for month, own in marks:
        mark = hashlib.sha256(f"{mark}/{month}:{own}".encode()).hexdigest()
        entry = store.publish_once(month, partial(build, month), mark, lambda _: numbers[month])
        releases.append({"month": month, **entry["notes"]})
    if history is not None:
        session.remove_fresh(spark, folder)
    return releases


def publish_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the income series as monthly releases and return what each one holds, added and restated."""
    store = SnapshotStore(spark, session.job_path(spark, "publish_releases", data_dir))
    releases = release_series(tb.load(spark, data_dir, tb.INCOME), store)
    return spark.createDataFrame(releases, "month string, n_areas long, n_new long, n_revised long, mean_2021 double")


PUBLISH_RELEASES_SQL = """
WITH v AS (SELECT area_code, published_at, strftime(published_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                  max(CASE WHEN NOT isnan(income_ineq_2021) THEN income_ineq_2021 END) AS value
           FROM income_inequality GROUP BY ALL),
held AS (SELECT m.month, area_code, published_at, value,
                row_number() OVER (PARTITION BY m.month, area_code ORDER BY published_at DESC) AS age
         FROM (SELECT DISTINCT month FROM v) m JOIN v ON v.month <= m.month),
r AS (SELECT month, area_code, published_at, value,
             lag(published_at) OVER (PARTITION BY area_code ORDER BY month) AS earlier FROM held WHERE age = 1)
SELECT month, count(*) AS n_areas, count(*) FILTER (WHERE earlier IS NULL) AS n_new,
       count(*) FILTER (WHERE earlier <> published_at) AS n_revised, avg(value) AS mean_2021
FROM r GROUP BY month
"""
