"""Each job equals its reference SQL evaluated by DuckDB over the same tables."""

import pytest

from cardioscope.plans import dashboard, exploration, streams, training, uploads
from tests.compare import assert_same

CASES = [
    (exploration.cleaned_age_class_counts, exploration.CLEANED_AGE_CLASS_COUNTS_SQL),
    (exploration.eda_sql_report, exploration.AGE_CLASS_COUNTS_RAW_SQL),
    (exploration.overview, exploration.OVERVIEW_SQL),
    (exploration.class_counts, exploration.CLASS_COUNTS_SQL),
    (exploration.mean_by_class, exploration.MEAN_BY_CLASS_SQL),
    (exploration.category_frequency, exploration.CATEGORY_FREQUENCY_SQL),
    (exploration.box_by_class, exploration.BOX_BY_CLASS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.drop_incomplete, exploration.DROP_INCOMPLETE_SQL),
    (exploration.range_filter, exploration.RANGE_FILTER_SQL),
    (exploration.class_filter, exploration.CLASS_FILTER_SQL),
    (exploration.age_midpoint, exploration.AGE_MIDPOINT_QUERY_SQL),
    (exploration.label_to_binary, exploration.LABEL_TO_BINARY_SQL),
    (exploration.head_rows, exploration.HEAD_ROWS_SQL),
    (exploration.clean_and_store_records, exploration.CLEANED_RECORDS_SQL),
    (exploration.risk_factor_odds, exploration.RISK_FACTOR_ODDS_SQL),
    (uploads.load_uploads, uploads.LOAD_UPLOADS_SQL),
    (dashboard.facet_filter, dashboard.FACET_FILTER_SQL),
    (dashboard.class_share, dashboard.CLASS_SHARE_SQL),
    (dashboard.risk_profile, dashboard.RISK_PROFILE_SQL),
    (dashboard.latest_rows, dashboard.LATEST_ROWS_SQL),
    (dashboard.box_by_age_class, dashboard.BOX_BY_AGE_CLASS_SQL),
    (dashboard.facet_values, dashboard.FACET_VALUES_SQL),
    (dashboard.cohort_class_share, dashboard.COHORT_CLASS_SHARE_SQL),
    (dashboard.cohort_risk_profile, dashboard.COHORT_RISK_PROFILE_SQL),
    (dashboard.cohort_latest_rows, dashboard.COHORT_LATEST_ROWS_SQL),
    (dashboard.cohort_box_by_age_class, dashboard.COHORT_BOX_BY_AGE_CLASS_SQL),
    (dashboard.fallback_scan, dashboard.FALLBACK_SCAN_SQL),
    (training.threshold_scores, training.THRESHOLD_SCORES_SQL),
    (training.roc_auc, training.ROC_AUC_SQL),
    (training.accuracy, training.ACCURACY_SQL),
    (training.weighted_prf, training.WEIGHTED_PRF_SQL),
    (training.binary_prf, training.BINARY_PRF_SQL),
    (training.confusion_matrix, training.CONFUSION_MATRIX_SQL),
    (training.log_loss, training.LOG_LOSS_SQL),
    (training.compare_scorers, training.COMPARE_SCORERS_SQL),
    (training.index_categories, training.INDEX_CATEGORIES_SQL),
    (training.index_label, training.INDEX_LABEL_SQL),
    (training.assemble_features, training.ASSEMBLE_FEATURES_SQL),
    (training.standardize, training.STANDARDIZE_SQL),
    (streams.demo_send_and_read, streams.DEMO_SEND_AND_READ_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables_dir, job, sql):
    assert_same(job(spark, odd_tables_dir), odd_tables_dir, sql)
