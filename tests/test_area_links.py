"""Long names linked to known areas, the year nearest to a survey, and the comparison of feature sets."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine import session
from tablemine.plans import areas, study
from tablemine.plans.modeling import CHOSEN_ALPHA


def test_names_fit_known_areas_by_their_words(spark):
    known = ["bolivia", "hong kong", "china", "kong hong china", "côte 2", "--", "region", "korea", "korea south"]
    names = ["Bolivia (Plurinational State of)", "Hong Kong,  CHINA (SAR)", "2-Côte region", "Nowhere", "", "South KOREA korea"]
    found = areas.match_contained_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                        spark.createDataFrame([(k,) for k in known], "area_key string"))
    assert {r["name"]: (r["n_fitting"], r["area_key"]) for r in found.collect()} == {
        names[0]: (1, "bolivia"), names[1]: (3, "kong hong china"), names[2]: (2, "côte 2"), names[3]: (0, None),
        names[4]: (0, None), names[5]: (2, "korea south")}


def test_words_of_very_many_names_are_met_in_parts(spark):
    # "of" waits for nothing; the areas made of "region" and "upper" alone fit every second name or all of them.
    names = spark.range(3000).selectExpr("concat('Place', id, if(id % 2 = 0, ' Upper', ''), ' (Region of)') AS name")
    known = ["region", "upper region", "region-upper", "place7 region", "place8", "of nowhere"]
    found = areas.match_contained_names(names, spark.createDataFrame([(k,) for k in known], "area_key string"))
    got = {r["name"]: (r["n_fitting"], r["area_key"]) for r in found.collect()}
    assert len(got) == 3000 and got["Place7 (Region of)"] == (2, "place7 region") and got["Place8 Upper (Region of)"] == (4, "region-upper")
    assert got["Place9 (Region of)"] == (1, "region") and got["Place10 Upper (Region of)"] == (3, "region-upper")


@pytest.mark.parametrize("year,expected", [(2005, (5, 2010, 1.0)), (2012, (2, 2010, 1.0)), (2013, (1, 2014, 3.0)), (2014, (0, 2014, 3.0)), (None, None)])
def test_nearest_known_year(spark, year, expected):
    # Known are 2010 and 2014; 2012 lies between them, 2020 is not a number.
    values = [1.0, None, None, None, 3.0, None, None, None, None, None, float("nan"), None]
    row = spark.createDataFrame([(values, year)], "v array<double>, y int").select(areas.nearest_known_year(F.col("v"), F.col("y")).alias("p")).first()["p"]
    assert (tuple(row) if row else None) == expected


def test_feature_sets_equal_models_fitted_one_by_one(spark):
    source = np.random.default_rng(5)
    x = source.normal(size=(300, 3)) * [1, 10, 0.1] + [0, 50, 3]
    y = x[:, 0] * x[:, 1] + 20 * x[:, 2] ** 2 + source.normal(size=300)
    rows = spark.createDataFrame([(a.tolist(), float(b), i % 5 == 0) for i, (a, b) in enumerate(zip(x, y))], "features array<double>, label double, is_test boolean")
    sets = {"all": ["a", "b", "c"], "-a": ["b", "c"], "-b": ["a", "c"]}
    results = study.compare_feature_sets(rows, ["a", "b", "c"], sets, CHOSEN_ALPHA)
    test = np.arange(300) % 5 == 0
    for (name, n_terms, error, ratio), chosen in zip(results, ([0, 1, 2], [1, 2], [0, 2])):
        terms = np.column_stack([x[:, chosen], *[x[:, i] * x[:, j] for i in chosen for j in chosen if i <= j]])
        mean, level = terms[~test].mean(axis=0), y[~test].mean()
        centred = terms[~test] - mean
        weights = np.linalg.solve(centred.T @ centred + CHOSEN_ALPHA * np.eye(terms.shape[1]), centred.T @ (y[~test] - level))
        expected = math.sqrt(np.mean(((terms[test] - mean) @ weights + level - y[test]) ** 2))
        assert n_terms == terms.shape[1] and error == pytest.approx(expected, rel=1e-6) and ratio == pytest.approx(error / results[0][2])
    assert study.compare_feature_sets(rows.limit(0), ["a", "b", "c"], sets, CHOSEN_ALPHA) == [("all", 9, None, None), ("-a", 5, None, None), ("-b", 5, None, None)]


def test_feature_study_covers_every_set(spark, small_dir):
    rows = study.feature_study(spark, small_dir).collect()
    assert [r["feature_set"] for r in rows] == list(study.feature_sets()) and len(rows) == 12
    assert {r["feature_set"]: r["n_terms"] for r in rows}["study"] == 35 and rows[0]["ratio"] == 1


def test_master_list_counts_each_spelling_and_code_once(spark, tmp_path):
    # Made-up areas: spelled in several ways, with several codes, repeated, empty or missing.
    rows = {"income_inequality": [("Oslo  Bay", "o1"), ("Oslo  Bay", "o1"), ("OSLO bay", "o2"), ("Oslo Bay", None), (None, "x"), (None, None)],
            "education_inequality": [("oslo bay", "o1"), ("Lima", None), ("", "e")], "human_development": [("lima", None), (" ", None)],
            "gender_inequality": [("Lima", None), ("ANT", None), (None, None)], "poverty_index": [("Ant", None), ("Ant", None)]}
    for name, cells in rows.items():
        spark.createDataFrame(cells, "area string, area_code string").write.parquet(f"{tmp_path}/{name}.parquet")
    master = areas.area_master(spark, str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in master.collect()} == {
        "oslo bay": ("OSLO bay", 4, "o1", 2, 4, 1, 0, 0, 0), "lima": ("Lima", 2, None, 0, 0, 1, 1, 0, 1), "ant": ("ANT", 2, None, 0, 0, 0, 1, 2, 0),
        "": ("", 2, "e", 1, 0, 1, 0, 0, 1), None: (None, 0, "x", 1, 2, 0, 1, 0, 0)}
    spellings = spark.read.parquet(f"{session.job_path(spark, 'area_master', str(tmp_path))}/spellings")
    assert sorted(spellings.collect(), key=str) == sorted(spellings.distinct().collect(), key=str) and spellings.count() == 11
    # No copy of every name for each thing that is counted.
    assert "Expand" not in master._jdf.queryExecution().executedPlan().toString()
