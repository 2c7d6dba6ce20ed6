"""Check the built-in queries against their reference SQL."""

import pytest

from sigmaloom.plans import (
    alerts,
    alerts_sql,
    detection,
    detection_sql,
    intake,
    intake_sql,
    learning,
    learning_sql,
    limits,
    limits_sql,
    live,
    live_sql,
    production,
    production_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    alerts.alert_episodes: alerts_sql.ALERT_EPISODES,
    alerts.alert_rates_rollup: alerts_sql.ALERT_RATES_ROLLUP,
    alerts.alerts_versus_inspections: alerts_sql.ALERTS_VERSUS_INSPECTIONS,
    alerts.masked_spikes: alerts_sql.MASKED_SPIKES,
    alerts.provisional_escalation: alerts_sql.PROVISIONAL_ESCALATION,
    alerts.top_alerting_machines: alerts_sql.TOP_ALERTING_MACHINES,
    detection.backtest_alerts: detection_sql.BACKTEST_ALERTS,
    detection.chart_any_series: detection_sql.CHART_ANY_SERIES,
    detection.chart_parameter_sweep: detection_sql.CHART_PARAMETER_SWEEP,
    detection.control_chart_points: detection_sql.CONTROL_CHART_POINTS,
    detection.detect_with_fallback_limits: detection_sql.DETECT_WITH_FALLBACK_LIMITS,
    detection.ewma_chart: detection_sql.EWMA_CHART,
    detection.machine_level_alerts: detection_sql.MACHINE_LEVEL_ALERTS,
    detection.replay_detection: detection_sql.REPLAY_DETECTION,
    detection.run_rule_violations: detection_sql.RUN_RULE_VIOLATIONS,
    detection.subgroup_range_chart: detection_sql.SUBGROUP_RANGE_CHART,
    intake.compact_archive: intake_sql.COMPACT_ARCHIVE,
    intake.decode_alert_envelopes: intake_sql.DECODE_ALERT_ENVELOPES,
    intake.infer_csv_column_types: intake_sql.INFER_CSV_COLUMN_TYPES,
    intake.notification_latency: intake_sql.NOTIFICATION_LATENCY,
    intake.payload_key_census: intake_sql.PAYLOAD_KEY_CENSUS,
    intake.reconcile_files_with_archive: intake_sql.RECONCILE_FILES_WITH_ARCHIVE,
    intake.repair_clock_times: intake_sql.REPAIR_CLOCK_TIMES,
    intake.resend_alert_impact: intake_sql.RESEND_ALERT_IMPACT,
    intake.sql_views_daily_overview: intake_sql.SQL_VIEWS_DAILY_OVERVIEW,
    intake.stuck_gauge_runs: intake_sql.STUCK_GAUGE_RUNS,
    intake.validate_readings: intake_sql.VALIDATE_READINGS,
    intake.watermark_loss: intake_sql.WATERMARK_LOSS,
    learning.joint_outliers: learning_sql.JOINT_OUTLIERS,
    limits.backfill_daily_limits: limits_sql.BACKFILL_DAILY_LIMITS,
    limits.baseline_normality: limits_sql.BASELINE_NORMALITY,
    limits.hourly_rolling_limits: limits_sql.HOURLY_ROLLING_LIMITS,
    limits.late_data_limit_restatement: limits_sql.LATE_DATA_LIMIT_RESTATEMENT,
    limits.limit_drift: limits_sql.LIMIT_DRIFT,
    limits.limit_file_audit: limits_sql.LIMIT_FILE_AUDIT,
    limits.limits_coverage_gaps: limits_sql.LIMITS_COVERAGE_GAPS,
    limits.replace_limit_files: limits_sql.REPLACE_LIMIT_FILES,
    limits.window_process_stats: limits_sql.WINDOW_PROCESS_STATS,
    live.archive_stream_by_hour: live_sql.ARCHIVE_STREAM_BY_HOUR,
    live.detect_alerts_stream: live_sql.DETECT_ALERTS_STREAM,
    live.parse_stream_records: live_sql.PARSE_STREAM_RECORDS,
    live.stream_alert_context: live_sql.STREAM_ALERT_CONTEXT,
    live.stream_chart_series: live_sql.STREAM_CHART_SERIES,
    live.stream_detect_limit_refresh: live_sql.STREAM_DETECT_LIMIT_REFRESH,
    live.stream_drop_resends: live_sql.STREAM_DROP_RESENDS,
    live.stream_limits_upsert: live_sql.STREAM_LIMITS_UPSERT,
    live.stream_machine_status: live_sql.STREAM_MACHINE_STATUS,
    live.stream_silent_machines: live_sql.STREAM_SILENT_MACHINES,
    live.stream_window_stats: live_sql.STREAM_WINDOW_STATS,
    production.changeover_losses: production_sql.CHANGEOVER_LOSSES,
    production.coating_yield: production_sql.COATING_YIELD,
    production.cross_web_profile: production_sql.CROSS_WEB_PROFILE,
    production.machine_variance_split: production_sql.MACHINE_VARIANCE_SPLIT,
    production.out_of_limit_stretches: production_sql.OUT_OF_LIMIT_STRETCHES,
    production.process_capability: production_sql.PROCESS_CAPABILITY,
    production.process_stability: production_sql.PROCESS_STABILITY,
    production.roll_summaries: production_sql.ROLL_SUMMARIES,
    production.roll_variation_split: production_sql.ROLL_VARIATION_SPLIT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_skewed_tables_with_nulls(
    spark, skewed_dir, splitting, query
):
    assert_matches_sql(query(spark, skewed_dir), SQL_BY_QUERY[query], skewed_dir)


def test_notifications_match_sql_and_include_every_text_field(spark, small_dir):
    outbox = live.notify_alerts(spark, small_dir)
    assert_matches_sql(outbox.drop("message"), live_sql.NOTIFICATION_TEXTS, small_dir)
    for row in outbox.drop("envelope_id", "record_no", "subject").collect():
        assert row.message == row.message.strip() and "\n" in row.message
        assert all(text in row.message for text in row)
