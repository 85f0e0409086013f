"""Snapshots that appear whole or not at all, and the monthly releases built on them."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablemine import session
from tablemine.plans.releases import release_history, release_of, release_series, utc_month
from tablemine.sources.snapshots import SnapshotStore


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, session.fresh_path(spark, "snapshots"))


def test_a_write_that_stops_halfway_leaves_the_former_snapshot(spark, store):
    store.publish("table", spark.range(10), "first")
    # Some tasks write their rows before another one fails.
    broken = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.publish("table", broken, "second")
    assert store.read("table").count() == 10 and store.entry("table")["made_from"] == "first"
    with pytest.raises(Exception, match="stopped"):
        store.publish("other", broken)
    assert store.entry("other") is None
    with pytest.raises(LookupError):
        store.read("other")


def test_a_snapshot_is_replaced_in_one_step_and_open_readers_keep_theirs(spark, store):
    store.publish("table", spark.range(10), "first", lambda rows: {"n": rows.count()})
    reader = store.read("table")
    store.publish("table", spark.range(20), "second")
    assert reader.count() == 10 and store.read("table").count() == 20
    built = []
    for mark in ("second", "third", "third"):
        store.publish_once("table", lambda: built.append(mark) or spark.range(5), mark)
    assert built == ["third"] and store.read("table").count() == 5


def publications(spark, rows):
    """Made-up publications of (area code, UTC day, value)."""
    stamped = [(code, dt.datetime.fromisoformat(day + "+00:00") if day else None, value) for code, day, value in rows]
    return spark.createDataFrame(stamped, "area_code string, published_at timestamp, income_ineq_2021 double")


EARLY = [("a", "2022-01-31T23:59:59", 10.0), ("a", "2022-01-02T00:00:00", 99.0), ("b", "2022-01-05T00:00:00", None),
         ("b", "2022-01-05T00:00:00", None), ("c", "2022-03-01T00:00:00", float("nan")), ("a", "2022-03-02T00:00:00", 20.0), ("d", None, 5.0)]


def test_releases_hold_what_was_known_at_the_end_of_each_month(spark, store):
    numbers = release_series(publications(spark, EARLY), store)
    assert numbers == [{"month": "2022-01", "n_areas": 2, "n_new": 2, "n_revised": 0, "mean_2021": 10.0},
                       {"month": "2022-03", "n_areas": 3, "n_new": 1, "n_revised": 1, "mean_2021": 20.0}]
    assert {(r["area_code"], r["income_ineq_2021"]) for r in store.read("2022-01").collect()} == {("a", 10.0), ("b", None)}
    assert release_series(publications(spark, []), SnapshotStore(spark, store.folder + uuid.uuid4().hex)) == []


def test_release_numbers_need_no_look_at_the_written_rows(spark, store, monkeypatch):
    publish = SnapshotStore.publish
    monkeypatch.setattr(SnapshotStore, "publish", lambda self, name, df, mark, notes: publish(self, name, df, mark, lambda rows: notes(None)))
    rows = [*EARLY, (None, "2022-02-01T00:00:00", 7.0), ("b", "2022-06-01T00:00:00", None), ("a", "2022-06-02T00:00:00", None)]
    for numbers in release_series(publications(spark, rows), store):
        held = store.read(numbers["month"]).collect()
        values = [r["income_ineq_2021"] for r in held if r["income_ineq_2021"] is not None and r["income_ineq_2021"] == r["income_ineq_2021"]]
        assert numbers["mean_2021"] == (sum(values) / len(values) if values else None) and numbers["n_areas"] == len(held)
        assert [numbers["n_new"], numbers["n_revised"]] == [sum(r["change"] == change for r in held) for change in ("new", "revised")]
    assert store.entry("2022-06")["notes"] == {"n_areas": 3, "n_new": 0, "n_revised": 2, "mean_2021": None} and store.entry("2022-02") is None


def test_a_release_is_selected_without_a_shuffle(spark):
    history = session.cut_lineage(release_history(publications(spark, [r for r in EARLY if r[1]])))
    release = release_of(history, "2022-03")
    assert "Exchange" not in release._jdf.queryExecution().executedPlan().toString()
    assert {(r["area_code"], r["change"]) for r in release.collect()} == {("a", "revised"), ("b", None), ("c", "new")}


def test_a_rerun_goes_on_behind_the_last_finished_release(spark, store, monkeypatch):
    written, publish = [], SnapshotStore.publish

    def stopping(self, name, *rest):
        if name == "2022-03" and not written[1:]:
            written.append("stopped")
            raise RuntimeError("stopped")
        written.append(name)
        return publish(self, name, *rest)

    monkeypatch.setattr(SnapshotStore, "publish", stopping)
    with pytest.raises(RuntimeError):
        release_series(publications(spark, EARLY), store)
    assert store.entry("2022-01") and not store.entry("2022-03")
    first = release_series(publications(spark, EARLY[::-1]), store)
    assert written == ["2022-01", "stopped", "2022-03"]
    # A later publication adds a release; one that changes March makes March and what follows anew.
    later = release_series(publications(spark, [*EARLY, ("b", "2022-05-01T00:00:00", 1.0)]), store)
    assert later[:2] == first and written[3:] == ["2022-05"]
    release_series(publications(spark, [*EARLY, ("b", "2022-05-01T00:00:00", 1.0), ("e", "2022-03-09T00:00:00", 1.0)]), store)
    assert written[4:] == ["2022-03", "2022-05"]


def test_months_are_utc_in_any_time_zone(spark):
    moments = publications(spark, [("a", "2022-01-31T23:30:00", 0.0), ("b", "2022-02-01T00:30:00", 0.0), ("c", "1969-12-31T23:59:59", 0.0)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Pacific/Auckland", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [r[0] for r in moments.orderBy("area_code").select(utc_month("published_at")).collect()] == ["2022-01", "2022-02", "1969-12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
