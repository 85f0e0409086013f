"""Each job over the stored tables returns what its reference SQL states (sf0.01)."""

from __future__ import annotations

import pytest

from compare import assert_same
from tablemine.plans import (areas as A, cleaning as C, exploration as X, modeling as M, preparation as P,
                             profiling as PR, releases as R, selection as SE, series_jobs as S)
from tablemine.streaming import latest_series as L

PREP = P.PREPARED_DATASET_SQL

CASES = [
    (P.prepared_dataset, PREP),
    (P.merged_indicators, P.OUTER_MERGE_SQL),
    (P.prepare_merged_dataset_v1, P.PREPARED_DATASET_V1_SQL),
    (PR.indicator_missing_totals, PR.MISSING_TOTAL_SQL),
    (PR.indicator_profiles, PR.PROFILE_SQL),
    (C.human_development_numeric, C.SELECT_NUMERIC_SQL),
    (C.gender_as_numbers, C.CAST_NUMERIC_SQL),
    (C.grouped_counts_parsed, C.PARSE_THOUSANDS_SQL),
    (C.gender_sentinels_nulled, C.REPLACE_SENTINEL_SQL),
    (C.poverty_missing_flags, C.FLAG_MISSING_SQL),
    (C.poverty_rows_with_a_measure, C.DROP_MISSING_SQL),
    (C.income_group_filled, C.FILL_CONSTANT_SQL),
    (C.poverty_medians_imputed, C.IMPUTE_MEDIAN_SQL),
    (C.development_rows_at_median, C.FILTER_AT_MEDIAN_SQL),
    (C.poverty_safe_names, C.RENAME_COLUMNS_SQL),
    (C.development_rounded, C.ROUND_COLUMNS_SQL),
    (C.poverty_severity, C.ROW_PRODUCT_SQL),
    (C.income_yearly_means, C.ROW_MEAN_SQL),
    (C.poverty_target_log, C.LOG_TRANSFORM_SQL),
    (C.gender_preview, C.PREVIEW_SQL),
    (PR.indicator_table_shapes, PR.TABLE_SHAPE_SQL),
    (PR.gender_column_info, PR.COLUMN_INFO_SQL),
    (PR.poverty_described, PR.DESCRIBE_SQL),
    (PR.development_described_rounded, PR.DESCRIBE_ROUNDED_SQL),
    (PR.income_group_counts, PR.GROUP_COUNT_SQL),
    (PR.prepared_group_means, PR.group_mean_sql(PREP)),
    (PR.education_null_counts, PR.NULL_COUNTS_SQL),
    (PR.gender_missing_counts, PR.MISSING_COUNTS_SQL),
    (PR.indicator_duplicate_counts, PR.DUPLICATE_COUNT_SQL),
    (PR.poverty_distinct_rows, PR.DISTINCT_ROWS_SQL),
    (PR.development_group_frequencies, PR.VALUE_COUNTS_SQL),
    (PR.poverty_column_variance, PR.COLUMN_VARIANCE_SQL),
    (PR.development_quartiles, PR.QUANTILES_EXACT_SQL),
    (PR.country_income_rollup, PR.COUNTRY_GROUP_MEANS_SQL),
    (PR.income_group_year_means, PR.GROUP_INDICATOR_MEANS_SQL),
    (PR.income_year_correlations_zero_filled, PR.CORR_ZERO_FILLED_SQL),
    (PR.development_correlations, PR.CORR_PAIRWISE_SQL),
    (PR.indicator_correlation_audit, PR.CORRELATION_AUDIT_SQL),
    (PR.prepared_correlation_heatmap, PR.heatmap_sql(PREP)),
    (X.poverty_index_histogram, X.HISTOGRAM_SQL),
    (X.poverty_index_density, X.DENSITY_SQL),
    (X.deprivation_histogram_density, X.HISTOGRAM_DENSITY_SQL),
    (X.poverty_index_box, X.BOX_STATS_SQL),
    (X.deprivation_violins, X.VIOLIN_STATS_SQL),
    (X.poverty_index_ridgeline, X.FACET_DENSITY_SQL),
    (X.poverty_scatter_grid, X.SCATTER_GRID_SQL),
    (X.prepared_pair_grid, X.pair_grid_sql(PREP)),
    (S.poverty_indexed_series, S.INDEXED_SERIES_SQL),
    (S.latest_income_series, S.LATEST_SERIES_VERSION_SQL),
    (L.streamed_latest_series, L.STREAMED_SQL),
    (M.model_set_query, M.model_set_sql(PREP)),
    (M.split_query, M.split_sql(PREP)),
    (M.folds_query, M.folds_sql(PREP)),
    (SE.development_polynomial_terms, SE.POLYNOMIAL_FEATURES_SQL),
    (SE.poverty_f_scores, SE.F_SCORES_SQL),
    (SE.poverty_k_best, SE.SELECT_K_BEST_SQL),
    (P.indicator_extracts, P.WRITE_INDICATOR_EXTRACTS_SQL),
    (A.area_master, A.AREA_MASTER_SQL),
    (A.merge_all_indicators, A.MERGED_AREAS_SQL),
    (A.poverty_rollup, A.POVERTY_ROLLUP_SQL),
    (A.quarantine_bad_rows, A.QUARANTINE_SQL),
    (A.rank_development, A.RANK_DEVELOPMENT_SQL),
    (A.match_official_names, A.OFFICIAL_NAMES_SQL),
    (A.inequality_at_survey, A.INEQUALITY_AT_SURVEY_SQL),
    (R.publish_releases, R.PUBLISH_RELEASES_SQL),
    (S.series_history, S.SERIES_HISTORY_SQL),
    (S.inequality_panel, S.INEQUALITY_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_flagship_writes_every_stage_and_reruns(spark, sf_dir, duck):
    from tablemine import session
    first = P.prepare_merged_dataset(spark, sf_dir)
    assert_same(first, duck, PREP)
    again = P.prepare_merged_dataset(spark, sf_dir)
    assert_same(again, duck, PREP)
    root = session.job_path(spark, "prepare_merged_dataset", sf_dir)
    for stage in ("poverty_extract", "merged", "filtered", "prepared"):
        assert spark.read.parquet(f"{root}/{stage}").count() > 0


FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [c[0] for c in CASES if c[0] not in (L.streamed_latest_series,)],
                         ids=[c[0].__name__ for c in CASES if c[0] not in (L.streamed_latest_series,)])
def test_plans_avoid_row_udfs_and_products(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan[:2000]
