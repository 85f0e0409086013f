"""Modelling jobs: the model set, splits, linear-family fits, tuning and scoring.

The model set is derived from the prepared dataset and checkpointed once, so
the several passes a job makes never recompute the merge.  Every linear,
ridge and lasso fit, cross-validation score and test score of a job comes from
one pass that computes per-fold R factors (see ``operators.regression``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.functions.parse import parse_decimal
from tablemine.operators import regression as rg
from tablemine.operators import tuning as tn
from tablemine.operators.split import assign_folds, hash_unit, train_test_split
from tablemine.plans import sqltext as sq
from tablemine.plans.preparation import prepare_merged, prepared_dataset
from tablemine.session import cut_lineage
from tablemine.sources import tables as tb

# The seven model predictors, in order, and the target.
MODEL_FEATURES = ["gii_rank", "gii", "sec_edu_female", "health_deprivation", "living_standards",
                  "below_1_25_per_day", "average_income_inequality"]
LABEL = "below_national_line"
# The penalty of the chosen degree-2 ridge model: the second of twenty log-spaced values from 0.01 to 10.
CHOSEN_ALPHA = 0.01438449888287663
TEST_KEY = tn.TEST_KEY


def model_set_from(prepared: DataFrame, keep=()) -> DataFrame:
    """``(area, features, label)`` and the columns to ``keep``: the seven model features and the target
    per prepared row; rows missing the label or any feature are left out.  The target's logarithm
    or any other label-derived column never enters ``features``."""
    feats = []
    for c in MODEL_FEATURES:
        col = F.col(c)
        feats.append((parse_decimal(col) if dict(prepared.dtypes)[c] == "string" else col).cast("double"))
    out = prepared.select("area", F.array(*feats).alias("features"), F.col(LABEL).cast("double").alias("label"), *keep)
    complete = F.col("label").isNotNull()
    for i in range(len(MODEL_FEATURES)):
        complete = complete & F.col("features").getItem(i).isNotNull()
    return out.where(complete)


def model_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model set over the stored tables, materialised in the shared folder."""
    return cut_lineage(model_set_from(prepared_dataset(spark, data_dir)))


def model_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model set (lazy; nothing materialised)."""
    return model_set_from(prepared_dataset(spark, data_dir))


def model_set_sql(prepared_sql: str) -> str:
    feats = ", ".join(["gii_rank::DOUBLE", sq.parse_decimal("gii"), sq.parse_decimal("sec_edu_female"),
                       "health_deprivation", "living_standards", "below_1_25_per_day", "average_income_inequality"])
    return (f"SELECT area, features, label FROM (SELECT area, [{feats}] AS features, below_national_line AS label "
            f"FROM ({prepared_sql})) WHERE label IS NOT NULL AND list_count(features) = 7")


def with_split(ms: DataFrame) -> DataFrame:
    return assign_folds(train_test_split(ms, "area"), "area", 5)


def split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the model set by area."""
    return train_test_split(model_set_query(spark, data_dir), "area").select("area", "label", "is_test")


def folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of the model set by area."""
    return assign_folds(model_set_query(spark, data_dir), "area", 5).select("area", "label", "fold")


def split_sql(prepared_sql: str) -> str:
    return (f"SELECT area, label, {sq.hash_unit('area', '42:')} < 0.2 AS is_test "
            f"FROM ({model_set_sql(prepared_sql)})")


def folds_sql(prepared_sql: str) -> str:
    return (f"SELECT area, label, CAST(floor(5 * {sq.hash_unit('area', 'fold42:')}) AS INTEGER) AS fold "
            f"FROM ({model_set_sql(prepared_sql)})")


# ---------------------------------------------------------------- fits on one split

def _split_factors(ms: DataFrame, degree: int) -> rg.Factors:
    """Factors keyed 0 (training rows) and -1 (test rows)."""
    split = train_test_split(ms, "area")
    key = F.when(F.col("is_test"), F.lit(TEST_KEY)).otherwise(F.lit(0))
    return rg.compute_factors(split, "features", len(MODEL_FEATURES), degree, "label", key)


def _coefficients(spark: SparkSession, fit: rg.LinearFit) -> DataFrame:
    rows = [("intercept", float(fit.intercept))] + [(n, float(w)) for n, w in zip(MODEL_FEATURES, fit.weights)]
    return spark.createDataFrame(rows, "term string, value double")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and weights of the seven features on the training rows."""
    f = _split_factors(model_set(spark, data_dir), 1)
    return _coefficients(spark, rg.fit_ridge(f, [0], rg.degree_subset(f.terms, 1), 0.0))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1, unscaled features, free intercept) coefficients on the training rows."""
    f = _split_factors(model_set(spark, data_dir), 1)
    return _coefficients(spark, rg.fit_ridge(f, [0], rg.degree_subset(f.terms, 1), 1.0))


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (alpha 0.01, unscaled features, free intercept) coefficients on the training rows."""
    f = _split_factors(model_set(spark, data_dir), 1)
    return _coefficients(spark, rg.fit_lasso(f, [0], rg.degree_subset(f.terms, 1), 0.01))


def _test_predictions(ms: DataFrame, f: rg.Factors, fit: rg.LinearFit, degree: int) -> DataFrame:
    subset = rg.degree_subset(f.terms, degree)
    test = train_test_split(ms, "area").where("is_test")
    return test.select("area", "label", rg.prediction_column("features", f.terms, fit, subset).alias("prediction"))


def poly_ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model (degree 2, alpha 0.0143...) fitted on training rows; test predictions."""
    ms = model_set(spark, data_dir)
    f = _split_factors(ms, 2)
    fit = rg.fit_ridge(f, [0], rg.degree_subset(f.terms, 2), CHOSEN_ALPHA)
    return _test_predictions(ms, f, fit, 2)


def estimate_missing_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national poverty share of surveyed areas that lack it, estimated by the chosen model.

    The model is fitted on all rows whose share was surveyed; shares filled with the median never enter the fit.
    ``median_fill`` is the median that the prepared dataset holds instead.
    """
    poverty = tb.load(spark, data_dir, tb.POVERTY)
    surveyed = poverty.withColumn("surveyed", parse_decimal(LABEL))
    prepared = prepare_merged(tb.load(spark, data_dir, tb.GENDER), tb.load(spark, data_dir, tb.INCOME), surveyed, keep=("surveyed",))
    rows = cut_lineage(model_set_from(prepared, keep=("surveyed",)))
    f = rg.compute_factors(rows.where("surveyed IS NOT NULL"), "features", len(MODEL_FEATURES), 2, "surveyed", F.lit(0))
    terms = rg.degree_subset(f.terms, 2)
    # Without any surveyed share there is nothing to estimate from.
    estimate = (rg.prediction_column("features", f.terms, rg.fit_ridge(f, [0], terms, CHOSEN_ALPHA), terms) if f.count([0])
                else F.lit(None).cast("double"))
    return rows.where("surveyed IS NULL").select("area", estimate.alias("estimate"), F.col("label").alias("median_fill"))


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored with the least-squares model fitted on the training rows."""
    ms = model_set(spark, data_dir)
    f = _split_factors(ms, 1)
    fit = rg.fit_ridge(f, [0], rg.degree_subset(f.terms, 1), 0.0)
    return _test_predictions(ms, f, fit, 1)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of least squares, degree-2 ridge (alpha 1) and lasso (alpha 0.01) on one split."""
    f = _split_factors(model_set(spark, data_dir), 2)
    return tn.compare_models(spark, f, [0], [("linear", 1, 0.0, False), ("poly_ridge", 2, 1.0, False),
                                             ("lasso", 1, 0.01, True)])


def holdout_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE as the degree varies alone (alpha fixed) and as alpha varies alone (degree 2)."""
    f = _split_factors(model_set(spark, data_dir), 3)
    sweeps = [("degree", d, d, CHOSEN_ALPHA) for d in (1, 2, 3)]
    sweeps += [("alpha", 10 ** (-4 + 3 * j / 9), 2, 10 ** (-4 + 3 * j / 9)) for j in range(10)]
    return tn.holdout_sweep(spark, f, [0], sweeps)


# ---------------------------------------------------------------- cross-validation and tuning

def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the chosen degree-2 ridge over the whole model set."""
    ms = assign_folds(model_set(spark, data_dir), "area", 5)
    f = rg.compute_factors(ms, "features", len(MODEL_FEATURES), 2, "label", F.col("fold"))
    return tn.cross_validate(spark, f, 5, 2, CHOSEN_ALPHA)


def _tuning_factors(spark: SparkSession, data_dir: str, folds: int, degree: int) -> rg.Factors:
    """Factors of the training rows by fold (floor(folds * v)) and of the test rows."""
    ms = train_test_split(model_set(spark, data_dir), "area")
    fold = F.floor(F.lit(float(folds)) * hash_unit("area", "fold42:")).cast("int")
    return rg.compute_factors(ms, "features", len(MODEL_FEATURES), degree, "label",
                              tn.split_key(F.col("is_test"), fold))


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree 1-3 x alpha 0.1, 1, 10 by five-fold CV on training rows; winner refitted and tested."""
    return tn.grid_search(spark, _tuning_factors(spark, data_dir, 5, 3), 5, (1, 2, 3), (0.1, 1.0, 10.0))


def ridge_fine_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-2 ridge over twenty log-spaced alphas (0.01 to 10) by ten-fold CV on training rows."""
    alphas = [10 ** (-2 + 3 * j / 19) for j in range(20)]
    grid = tn.grid_search(spark, _tuning_factors(spark, data_dir, 10, 2), 10, (2,), alphas, with_test=False)
    return grid.select("alpha", "cv_mse", "cv_rmse", "rank")


def ridge_final_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree 1-3 x ten log-spaced alphas (0.0001 to 0.1), five folds; winner refitted and tested."""
    alphas = [10 ** (-4 + j / 3) for j in range(10)]
    return tn.grid_search(spark, _tuning_factors(spark, data_dir, 5, 3), 5, (1, 2, 3), alphas)
