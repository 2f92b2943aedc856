"""Every job with a plain-SQL statement of its result agrees with DuckDB running that statement."""

import os

import pytest

from haulcast import jobs
from haulcast.operators import audit_sql, features_sql, reports_sql, runs_sql, timeline_sql
from haulcast.plans import haulage_sql
from tests.frames import diff

CASES = [
    (jobs.drop_idle_days_job, timeline_sql.DROP_IDLE_DAYS_SQL),
    (jobs.adjust_weigh_hour_job, timeline_sql.ADJUST_WEIGH_HOUR_SQL),
    (jobs.flag_rain_job, timeline_sql.FLAG_RAIN_SQL),
    (jobs.clean_daily_log_job, timeline_sql.CLEAN_DAILY_LOG_SQL),
    (jobs.parse_day_job, timeline_sql.PARSE_DAY_SQL),
    (jobs.validate_entries_job, timeline_sql.VALIDATE_ENTRIES_SQL),
    (jobs.upsert_entries_job, timeline_sql.UPSERT_ENTRIES_SQL),
    (jobs.newest_entries_first_job, timeline_sql.NEWEST_ENTRIES_FIRST_SQL),
    (jobs.conform_entries_job, timeline_sql.CONFORM_ENTRIES_SQL),
    (jobs.stack_sources_job, timeline_sql.STACK_SOURCES_SQL),
    (jobs.build_timeline_job, timeline_sql.BUILD_TIMELINE_SQL),
    (jobs.build_timeline_corrected_job, timeline_sql.BUILD_TIMELINE_CORRECTED_SQL),
    (jobs.sequence_days_job, timeline_sql.SEQUENCE_DAYS_SQL),
    (jobs.date_label_job, timeline_sql.DATE_LABEL_SQL),
    (jobs.audit_daily_log_job, audit_sql.AUDIT_DAILY_LOG_SQL),
    (jobs.reconcile_actuals_job, audit_sql.RECONCILE_ACTUALS_SQL),
    (jobs.feature_table_job, features_sql.FEATURE_TABLE_SQL),
    (jobs.feature_table_corrected_job, features_sql.FEATURE_TABLE_CORRECTED_SQL),
    (jobs.add_lags_job, features_sql.ADD_LAGS_SQL),
    (jobs.add_trailing_means_job, features_sql.ADD_TRAILING_MEANS_SQL),
    (jobs.add_calendar_job, features_sql.ADD_CALENDAR_SQL),
    (jobs.add_log_production_job, features_sql.ADD_LOG_PRODUCTION_SQL),
    (jobs.latest_row_job, features_sql.LATEST_ROW_SQL),
    (jobs.attach_latest_job, features_sql.ATTACH_LATEST_SQL),
    (jobs.next_day_features_job, features_sql.NEXT_DAY_FEATURES_SQL),
    (jobs.next_day_features_corrected_job, features_sql.NEXT_DAY_FEATURES_CORRECTED_SQL),
    (jobs.training_rows_job, features_sql.TRAINING_ROWS_SQL),
    (jobs.training_readiness_job, features_sql.TRAINING_READINESS_SQL),
    (jobs.standardize_job, features_sql.STANDARDIZE_SQL),
    (jobs.time_folds_job, features_sql.TIME_FOLDS_SQL),
    (jobs.r2_by_group_job, features_sql.R2_BY_GROUP_SQL),
    (jobs.default_plan_job, haulage_sql.DEFAULT_PLAN_SQL),
    (jobs.trip_capacity_job, haulage_sql.TRIP_CAPACITY_SQL),
    (jobs.resolve_plan_job, haulage_sql.RESOLVE_PLAN_SQL),
    (jobs.trips_needed_job, haulage_sql.TRIPS_NEEDED_SQL),
    (jobs.trip_gap_job, haulage_sql.TRIP_GAP_SQL),
    (jobs.expected_backlog_job, haulage_sql.EXPECTED_BACKLOG_SQL),
    (jobs.backlog_status_job, haulage_sql.BACKLOG_STATUS_SQL),
    (jobs.trailing_days_job, reports_sql.TRAILING_DAYS_SQL),
    (jobs.last_rows_job, reports_sql.LAST_ROWS_SQL),
    (jobs.recent_period_job, reports_sql.RECENT_PERIOD_SQL),
    (jobs.productive_days_job, reports_sql.PRODUCTIVE_DAYS_SQL),
    (jobs.period_summary_job, reports_sql.PERIOD_SUMMARY_SQL),
    (jobs.mean_production_job, reports_sql.MEAN_PRODUCTION_SQL),
    (jobs.zero_backlog_days_job, reports_sql.ZERO_BACKLOG_DAYS_SQL),
    (jobs.mean_backlog_job, reports_sql.MEAN_BACKLOG_SQL),
    (jobs.total_production_job, reports_sql.TOTAL_PRODUCTION_SQL),
    (jobs.has_backlog_data_job, reports_sql.HAS_BACKLOG_DATA_SQL),
    (jobs.backlog_tracker_job, reports_sql.BACKLOG_TRACKER_SQL),
    (jobs.to_tonnes_job, reports_sql.TO_TONNES_SQL),
    (jobs.number_label_job, reports_sql.NUMBER_LABEL_SQL),
    (jobs.entry_report_job, reports_sql.ENTRY_REPORT_SQL),
    (jobs.weekly_backlog_trend_job, reports_sql.WEEKLY_BACKLOG_TREND_SQL),
    (jobs.weekly_fleet_check_job, haulage_sql.WEEKLY_FLEET_CHECK_SQL),
    (jobs.plan_accuracy_job, haulage_sql.PLAN_ACCURACY_SQL),
    (jobs.rain_impact_job, reports_sql.RAIN_IMPACT_SQL),
    (jobs.site_ranking_job, reports_sql.SITE_RANKING_SQL),
    (jobs.pick_best_job, runs_sql.PICK_BEST_SQL),
    (jobs.model_leaderboard_job, runs_sql.MODEL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    problems = diff(job(spark, folder), folder, sql)
    assert not problems, "\n".join(problems)
