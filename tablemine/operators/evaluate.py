"""Scoring and residual diagnostics of regression predictions.

Scored rows carry a label and a prediction column.  Every statistic is one
partially aggregated pass; medians come from the distributed order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemine.operators.distribution import box_stats, histogram
from tablemine.operators.quantile import interpolated_quantiles, unpivot_values
from tablemine.operators.series import with_positions
from tablemine.sources.files import write_text_report


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction",
              out: str = "residual") -> DataFrame:
    """Actual minus predicted; NULL if either is NULL."""
    return scored.withColumn(out, F.col(label) - F.col(prediction))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n, mse, rmse, r2`` over rows with both values; r2 is NULL for a constant label."""
    ok = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    agg = ok.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                 F.sum(err * err).alias("__sse"), F.var_pop(label).alias("__vp"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__vp") * F.col("n"))).alias("r2"))


def residual_summary(errors: DataFrame, col: str = "residual") -> DataFrame:
    """``n, mean, median, std``: interpolated median and population deviation of errors."""
    e = errors.where(F.col(col).isNotNull() & ~F.isnan(col))
    mom = e.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.stddev_pop(col).alias("std"))
    med = interpolated_quantiles(e, col, [0.5], names=["median"]).first()
    m = med["median"] if med is not None else None
    return mom.select("n", "mean", F.lit(m).cast("double").alias("median"), "std")


def error_statistics(errors: DataFrame, col: str = "residual") -> DataFrame:
    """The three labelled error statistics of a residual report."""
    s = residual_summary(errors, col)
    return s.select(F.inline(F.array(
        F.struct(F.lit("Mean Error").alias("statistic"), F.col("mean").alias("value")),
        F.struct(F.lit("Median Error").alias("statistic"), F.col("median").alias("value")),
        F.struct(F.lit("Standard Deviation of Errors").alias("statistic"), F.col("std").alias("value")))))


REPORT_ORDER = ["Mean Error", "Median Error", "Standard Deviation of Errors"]


def error_histogram(errors: DataFrame, col: str = "residual", bins: int = 50) -> DataFrame:
    """Equal-width histogram of the errors (50 bins in the residual diagnosis)."""
    return histogram(errors, col, bins)


def errors_by_feature_value(scored: DataFrame, features, col: str = "residual", bins: int | None = None) -> DataFrame:
    """Box statistics of the errors for each distinct value of each feature.

    With ``bins``, a continuous feature is first cut into that many equal-width
    bins over its range and ``value`` is the bin's lower edge, so the output is
    bounded by features x bins instead of by distinct values.
    """
    long = unpivot_values(scored.where(F.col(col).isNotNull()), features, "feature", "value", keep=[col])
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if bins:
        rng = long.groupBy("feature").agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
        long = long.join(F.broadcast(rng), "feature")
        width = F.when(F.col("__hi") > F.col("__lo"), (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))).otherwise(1.0)
        b = F.least(F.floor((F.col("value") - F.col("__lo")) / width), F.lit(bins - 1))
        long = long.withColumn("value", F.col("__lo") + b * width).drop("__lo", "__hi")
    return box_stats(long, col, ["feature", "value"])


def residual_at_median(scored: DataFrame, features, col: str = "residual") -> DataFrame:
    """Per feature: its interpolated median, and error count, mean and population
    deviation on the rows whose value equals that median (n = 0 and NULLs when empty)."""
    long = unpivot_values(scored.where(F.col(col).isNotNull()), features, "feature", "value", keep=[col])
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    meds = interpolated_quantiles(long, "value", [0.5], ["feature"], ["median"]).select(
        F.col("feature").alias("__f"), "median")
    # One median per feature: a table bounded by the number of features.
    at = long.join(F.broadcast(meds), (F.col("feature") == F.col("__f")) & (F.col("value") == F.col("median")),
                   "inner").select("feature", F.col(col))
    stats = at.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean_error"),
                                      F.stddev_pop(col).alias("std_error"))
    every = scored.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (every.join(F.broadcast(meds), F.col("feature") == F.col("__f"), "left")
            .join(stats, "feature", "left")
            .select("feature", "median", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "mean_error", "std_error"))


def error_report(errors: DataFrame, path: str, col: str = "residual", title: str = "Residual Error Report",
                 mode: str = "error") -> DataFrame:
    """Write the mean, median and population deviation of the errors as labelled text lines
    (a title, a rule, then 'label: value') and return them as rows."""
    stats = error_statistics(errors, col)
    write_text_report(stats, path, title, mode=mode, order=REPORT_ORDER)
    return stats


def actual_vs_predicted(scored: DataFrame, order_by, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(pos, actual, predicted)`` on one shared 0-based position axis in an explicit order."""
    ok = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return with_positions(ok, order_by).select("pos", F.col(label).alias("actual"), F.col(prediction).alias("predicted"))
