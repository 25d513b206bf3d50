"""Map each deterministic job to the reference SQL that defines its expected result."""

from hearthcast.plans import (
    dashboard,
    dashboard_sql,
    datasets,
    datasets_sql,
    delivery,
    delivery_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    live_monitoring,
    live_monitoring_sql,
    live_scoring,
    live_scoring_sql,
    pricing,
    pricing_sql,
    publishing,
    publishing_sql,
    requests,
    requests_sql,
    results,
    results_sql,
    serving,
    serving_sql,
    topic_operations,
    topic_operations_sql,
    uploads,
    uploads_sql,
)

BATCH_JOBS = {
    datasets.check_features: datasets_sql.CHECK_FEATURES,
    datasets.assemble_features: datasets_sql.ASSEMBLE_FEATURES,
    datasets.profile_features: datasets_sql.PROFILE_FEATURES,
    uploads.stage_csv_files: uploads_sql.STAGE_CSV_FILES,
    uploads.csv_infer_schema: uploads_sql.CSV_INFER_SCHEMA,
    uploads.csv_scan_houses: uploads_sql.CSV_SCAN_HOUSES,
    uploads.normalize_columns: uploads_sql.NORMALIZE_COLUMNS,
    uploads.resolve_label_features: uploads_sql.RESOLVE_LABEL_FEATURES,
    publishing.publish_first_records: publishing_sql.PUBLISH_FIRST_RECORDS,
    publishing.publish_house_files: publishing_sql.PUBLISH_HOUSE_FILES,
    serving.score_houses: serving_sql.SCORE_HOUSES,
    serving.coerce_features: serving_sql.COERCE_FEATURES,
    serving.score_batch_calls: serving_sql.SCORE_BATCH_CALLS,
    serving.score_form_calls: serving_sql.SCORE_FORM_CALLS,
    serving.rescore_prediction_log: serving_sql.RESCORE_PREDICTION_LOG,
    serving.resolve_models: serving_sql.RESOLVE_MODELS,
    serving.promote_best_model: serving_sql.PROMOTE_BEST_MODEL,
    evaluation.prediction_errors: evaluation_sql.PREDICTION_ERRORS,
    evaluation.evaluate_saved_models: evaluation_sql.EVALUATE_SAVED_MODELS,
    evaluation.error_by_segment: evaluation_sql.ERROR_BY_SEGMENT,
    evaluation.error_by_map_cell: evaluation_sql.ERROR_BY_MAP_CELL,
    evaluation.forest_size_curve: evaluation_sql.FOREST_SIZE_CURVE,
    explanations.partial_dependence: explanations_sql.PARTIAL_DEPENDENCE,
    explanations.prediction_contributions: explanations_sql.PREDICTION_CONTRIBUTIONS,
    explanations.prediction_spread: explanations_sql.PREDICTION_SPREAD,
    dashboard.feed_records: dashboard_sql.FEED_RECORDS,
    dashboard.latest_predictions: dashboard_sql.LATEST_PREDICTIONS,
    dashboard.recent_price_stats: dashboard_sql.RECENT_PRICE_STATS,
    dashboard.rolling_price_stats: dashboard_sql.ROLLING_PRICE_STATS,
    dashboard.dashboard_snapshots: dashboard_sql.DASHBOARD_SNAPSHOTS,
    dashboard.dashboard_cards: dashboard_sql.DASHBOARD_CARDS,
    results.valid_results: results_sql.VALID_RESULTS,
    results.recent_error_metrics: results_sql.RECENT_ERROR_METRICS,
    results.recent_error_series: results_sql.RECENT_ERROR_SERIES,
    results.rolling_error_metrics: results_sql.ROLLING_ERROR_METRICS,
    results.result_log_lines: results_sql.RESULT_LOG_LINES,
    results.calibration_by_decile: results_sql.CALIBRATION_BY_DECILE,
    results.worst_results: results_sql.WORST_RESULTS,
    results.daily_scorecard: results_sql.DAILY_SCORECARD,
    results.audit_result_errors: results_sql.AUDIT_RESULT_ERRORS,
    requests.decode_requests: requests_sql.DECODE_REQUESTS,
    requests.request_quality_report: requests_sql.REQUEST_QUALITY_REPORT,
    requests.feature_drift: requests_sql.FEATURE_DRIFT,
    requests.out_of_range_requests: requests_sql.OUT_OF_RANGE_REQUESTS,
    delivery.reconcile_requests_results: delivery_sql.RECONCILE_REQUESTS_RESULTS,
    delivery.late_messages: delivery_sql.LATE_MESSAGES,
    delivery.consumer_lag: delivery_sql.CONSUMER_LAG,
    delivery.expire_topic_messages: delivery_sql.EXPIRED_MESSAGES,
    serving.score_through_outage: serving_sql.PRICES_THROUGH_OUTAGE,
    pricing.score_uploaded_files: pricing_sql.PRICED_LINES,
    topic_operations.stream_through_retention: topic_operations_sql.REQUESTS_THROUGH_RETENTION,
}

STREAM_JOBS = {
    live_scoring.stream_score_houses: live_scoring_sql.SCORED_HOUSE_REQUESTS,
    live_scoring.stream_rejected_requests: live_scoring_sql.REJECTED_HOUSE_REQUESTS,
    live_scoring.stream_score_districts: live_scoring_sql.SCORED_DISTRICT_REQUESTS,
    live_scoring.launch_scoring_service: live_scoring_sql.SERVED_PREDICTIONS,
    live_scoring.stream_model_rollover: live_scoring_sql.PREDICTIONS_BY_RELEASE,
    live_scoring.stream_shadow_scoring: live_scoring_sql.SHADOW_COMPARISON,
    live_monitoring.stream_price_stats: dashboard_sql.RECENT_PRICE_STATS,
    live_monitoring.stream_dashboard_feed: dashboard_sql.LATEST_PREDICTIONS,
    live_monitoring.stream_price_stats_by_sender: live_monitoring_sql.PRICE_STATS_BY_SENDER,
    live_monitoring.stream_error_metrics: results_sql.RECENT_ERROR_METRICS,
    live_monitoring.stream_error_series: results_sql.RECENT_ERROR_SERIES,
    live_monitoring.stream_sliding_errors: live_monitoring_sql.SLIDING_ERRORS,
    live_monitoring.stream_error_alerts: live_monitoring_sql.ERROR_ALERTS,
    live_monitoring.resume_consumer_groups: live_monitoring_sql.CONSUMER_POSITIONS,
    live_monitoring.stream_monitors_from_commits: live_monitoring_sql.MONITORS_FROM_COMMITS,
    live_monitoring.stream_archive_predictions: live_monitoring_sql.ARCHIVED_DAYS,
    live_monitoring.stream_upsert_results: live_monitoring_sql.LATEST_RESULTS,
    live_monitoring.stream_dedupe_requests: live_monitoring_sql.ORIGINAL_REQUESTS,
    live_monitoring.stream_scoring_latency: live_monitoring_sql.SCORING_LATENCY,
    live_monitoring.stream_producer_runs: live_monitoring_sql.PRODUCER_RUNS,
}
