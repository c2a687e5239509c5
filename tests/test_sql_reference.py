"""Every job that has reference SQL returns the same rows as that SQL in DuckDB.

Run on the standard sf0.01 tables and on the odd copy, whose nulls, repeated
rows and repeated keys exercise the defect handling.
"""

from __future__ import annotations

import pytest
from support import assert_same

from labelwise.jobs import evaluation, merging, preparation, profile, rawtext, results

CASES = [
    (profile.row_count, profile.ROW_COUNT_SQL),
    (profile.class_counts, profile.CLASS_COUNTS_SQL),
    (profile.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
    (profile.class_distribution_by_run, profile.CLASS_DISTRIBUTION_BY_RUN_SQL),
    (profile.feature_summary, profile.FEATURE_SUMMARY_SQL),
    (profile.feature_summary_by_class, profile.FEATURE_SUMMARY_BY_CLASS_SQL),
    (profile.feature_summary_by_run, profile.FEATURE_SUMMARY_BY_RUN_SQL),
    (profile.feature_invalid_counts, profile.FEATURE_INVALID_COUNTS_SQL),
    (profile.data_quality_by_shard, profile.DATA_QUALITY_BY_SHARD_SQL),
    (profile.late_rows_by_run, profile.LATE_ROWS_BY_RUN_SQL),
    (profile.feature_histogram, profile.FEATURE_HISTOGRAM_SQL),
    (profile.feature_label_correlation, profile.FEATURE_LABEL_CORRELATION_SQL),
    (profile.feature_correlation_matrix, profile.FEATURE_CORRELATION_MATRIX_SQL),
    (profile.class_separation_ranking, profile.CLASS_SEPARATION_RANKING_SQL),
    (profile.feature_drift_by_run, profile.FEATURE_DRIFT_BY_RUN_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.accuracy_by_eval, evaluation.ACCURACY_BY_EVAL_SQL),
    (evaluation.weighted_f1_by_eval, evaluation.WEIGHTED_F1_BY_EVAL_SQL),
    (evaluation.weighted_precision_by_eval, evaluation.WEIGHTED_PRECISION_BY_EVAL_SQL),
    (evaluation.weighted_recall_by_eval, evaluation.WEIGHTED_RECALL_BY_EVAL_SQL),
    (evaluation.binary_f1_by_eval, evaluation.BINARY_F1_BY_EVAL_SQL),
    (evaluation.roc_auc_by_eval, evaluation.ROC_AUC_BY_EVAL_SQL),
    (evaluation.pr_auc_by_eval, evaluation.PR_AUC_BY_EVAL_SQL),
    (evaluation.average_precision_by_eval, evaluation.AVERAGE_PRECISION_BY_EVAL_SQL),
    (evaluation.raw_score_roc_auc_by_eval, evaluation.RAW_SCORE_ROC_AUC_BY_EVAL_SQL),
    (evaluation.roc_curve_points, evaluation.ROC_CURVE_POINTS_SQL),
    (evaluation.pr_curve_points, evaluation.PR_CURVE_POINTS_SQL),
    (evaluation.ks_statistic_by_eval, evaluation.KS_STATISTIC_BY_EVAL_SQL),
    (evaluation.lift_by_decile, evaluation.LIFT_BY_DECILE_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    (evaluation.log_loss_by_eval, evaluation.LOG_LOSS_BY_EVAL_SQL),
    (evaluation.brier_score_by_eval, evaluation.BRIER_SCORE_BY_EVAL_SQL),
    (evaluation.evaluation_report_by_eval, evaluation.EVALUATION_REPORT_BY_EVAL_SQL),
    (evaluation.metrics_by_run_segment, evaluation.METRICS_BY_RUN_SEGMENT_SQL),
    (evaluation.calibration_error_by_eval, evaluation.CALIBRATION_ERROR_BY_EVAL_SQL),
    (evaluation.confusion_by_run_segment, evaluation.CONFUSION_BY_RUN_SEGMENT_SQL),
    (evaluation.calibration_by_run_segment, evaluation.CALIBRATION_BY_RUN_SEGMENT_SQL),
    (evaluation.lift_by_run_segment, evaluation.LIFT_BY_RUN_SEGMENT_SQL),
    (preparation.drop_invalid_rows, preparation.DROP_INVALID_ROWS_SQL),
    (preparation.head_sample, preparation.HEAD_SAMPLE_SQL),
    (preparation.bernoulli_sample_keyed, preparation.BERNOULLI_SAMPLE_KEYED_SQL),
    (preparation.train_test_split_keyed, preparation.TRAIN_TEST_SPLIT_KEYED_SQL),
    (preparation.stratified_split_exact, preparation.STRATIFIED_SPLIT_EXACT_SQL),
    (preparation.split_class_balance, preparation.SPLIT_CLASS_BALANCE_SQL),
    (preparation.fit_std_scaler, preparation.FIT_STD_SCALER_SQL),
    (preparation.fit_preprocessor_sample, preparation.FIT_PREPROCESSOR_SAMPLE_SQL),
    (preparation.fit_zscore_train, preparation.FIT_ZSCORE_TRAIN_SQL),
    (preparation.score_fixed_logistic, preparation.SCORE_FIXED_LOGISTIC_SQL),
    (preparation.assemble_features, preparation.ASSEMBLE_FEATURES_SQL),
    (preparation.std_scale_uncentred, preparation.STD_SCALE_UNCENTRED_SQL),
    (preparation.prepare_scaled_split, preparation.PREPARE_SCALED_SPLIT_SQL),
    (preparation.zscore_transform, preparation.ZSCORE_TRANSFORM_SQL),
    (rawtext.ingest_raw_lines, rawtext.INGEST_RAW_LINES_SQL),
    (rawtext.audit_raw_fields, rawtext.AUDIT_RAW_FIELDS_SQL),
    (rawtext.quarantine_raw_lines, rawtext.QUARANTINE_RAW_LINES_SQL),
    (merging.merge_collisions_by_event, merging.MERGE_COLLISIONS_BY_EVENT_SQL),
    (results.clean_results_log, results.CLEAN_RESULTS_LOG_SQL),
    (results.append_results_log, results.APPEND_RESULTS_LOG_SQL),
    (results.dedupe_results_log, results.DEDUPE_RESULTS_LOG_SQL),
    (results.model_leaderboard, results.MODEL_LEADERBOARD_SQL),
    (results.train_time_summary, results.TRAIN_TIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01.execute(sql).fetchall())


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd.execute(sql).fetchall())
