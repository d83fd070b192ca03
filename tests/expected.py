"""DuckDB reference queries used to verify each job's output."""

from daycast.plans import (
    backfill_sql,
    daily_update_sql,
    data_quality_sql,
    diagnostics_sql,
    feature_views_sql,
    fetched_files_sql,
    inference_sql,
    monitoring_sql,
    publishing_sql,
    solar_wind_sql,
    training_sets_sql,
)
from daycast.streaming import (
    daily_tables_sql,
    dashboard_sql,
    forecasts_sql,
    live_readings_sql,
    settlement_sql,
)

EXPECTED_SQL = {
    "index_text_to_csv": fetched_files_sql.INDEX_TEXT_TO_CSV,
    "nowcast_complete_days": fetched_files_sql.NOWCAST_COMPLETE_DAYS,
    "index_file_audit": fetched_files_sql.INDEX_FILE_AUDIT,
    "csv_required_columns": fetched_files_sql.CSV_REQUIRED_COLUMNS,
    "index_day_lookup": fetched_files_sql.INDEX_DAY_LOOKUP,
    "weather_payload_rows": fetched_files_sql.WEATHER_PAYLOAD_ROWS,
    "solar_feed_parse": fetched_files_sql.SOLAR_FEED_PARSE,
    "index_backfill": backfill_sql.INDEX_BACKFILL,
    "index_csv_backfill": backfill_sql.INDEX_CSV_BACKFILL,
    "weather_backfill": backfill_sql.WEATHER_BACKFILL,
    "solar_backfill": backfill_sql.SOLAR_BACKFILL,
    "full_backfill": backfill_sql.FULL_BACKFILL,
    "upsert_change_report": backfill_sql.UPSERT_CHANGE_REPORT,
    "table_version_compare": backfill_sql.TABLE_VERSION_COMPARE,
    "daily_feature_update": daily_update_sql.DAILY_FEATURE_UPDATE,
    "daily_update_catch_up": daily_update_sql.DAILY_UPDATE_CATCH_UP,
    "incremental_feature_refresh": daily_update_sql.INCREMENTAL_FEATURE_REFRESH,
    "solar_archive_hourly": solar_wind_sql.SOLAR_ARCHIVE_HOURLY,
    "solar_reading_join": solar_wind_sql.SOLAR_READING_JOIN,
    "plasma_forward_fill": solar_wind_sql.PLASMA_FORWARD_FILL,
    "solar_reading_pressure": solar_wind_sql.SOLAR_READING_PRESSURE,
    "solar_daily_means": solar_wind_sql.SOLAR_DAILY_MEANS,
    "solar_window_features": solar_wind_sql.SOLAR_WINDOW_FEATURES,
    "solar_drop_report": solar_wind_sql.SOLAR_DROP_REPORT,
    "solar_nowcast_features": solar_wind_sql.SOLAR_NOWCAST_FEATURES,
    "geomagnetic_features": feature_views_sql.GEOMAGNETIC_FEATURES,
    "feature_view_weather": feature_views_sql.FEATURE_VIEW_WEATHER,
    "feature_view_solar": feature_views_sql.FEATURE_VIEW_SOLAR,
    "view_join_coverage": feature_views_sql.VIEW_JOIN_COVERAGE,
    "batch_window_read": feature_views_sql.BATCH_WINDOW_READ,
    "latest_feature_row": feature_views_sql.LATEST_FEATURE_ROW,
    "inference_feature_rows": feature_views_sql.INFERENCE_FEATURE_ROWS,
    "horizon_labels": training_sets_sql.HORIZON_LABELS,
    "training_set_ratio_split": training_sets_sql.TRAINING_SET_RATIO_SPLIT,
    "training_set_cutoff_split": training_sets_sql.TRAINING_SET_CUTOFF_SPLIT,
    "site_time_split": training_sets_sql.SITE_TIME_SPLIT,
    "class_balance": training_sets_sql.CLASS_BALANCE,
    "impute_missing_features": training_sets_sql.IMPUTE_MISSING_FEATURES,
    "feature_drift": diagnostics_sql.FEATURE_DRIFT,
    "solar_activity_screening": diagnostics_sql.SOLAR_ACTIVITY_SCREENING,
    "inference_refresh_window": inference_sql.INFERENCE_REFRESH_WINDOW,
    "context_export": publishing_sql.CONTEXT_EXPORT,
    "prediction_export": publishing_sql.PREDICTION_EXPORT,
    "prediction_upsert": publishing_sql.PREDICTION_UPSERT,
    "dashboard_risk_cards": publishing_sql.DASHBOARD_RISK_CARDS,
    "dashboard_context_cards": publishing_sql.DASHBOARD_CONTEXT_CARDS,
    "map_intensity": publishing_sql.MAP_INTENSITY,
    "index_quality_report": data_quality_sql.INDEX_QUALITY_REPORT,
    "weather_quality_report": data_quality_sql.WEATHER_QUALITY_REPORT,
    "solar_quality_report": data_quality_sql.SOLAR_QUALITY_REPORT,
    "quality_quarantine": data_quality_sql.QUALITY_QUARANTINE,
    "coverage_summary": data_quality_sql.COVERAGE_SUMMARY,
    "coverage_gaps": data_quality_sql.COVERAGE_GAPS,
    "index_consistency": data_quality_sql.INDEX_CONSISTENCY,
    "nowcast_revisions": data_quality_sql.NOWCAST_REVISIONS,
    "hindcast_next_day": monitoring_sql.HINDCAST_NEXT_DAY,
    "confusion_matrix": monitoring_sql.CONFUSION_MATRIX,
    "binary_metrics": monitoring_sql.BINARY_METRICS,
    "class_report": monitoring_sql.CLASS_REPORT,
    "roc_auc": monitoring_sql.ROC_AUC,
    "threshold_sweep": monitoring_sql.THRESHOLD_SWEEP,
    "risk_category_outcomes": monitoring_sql.RISK_CATEGORY_OUTCOMES,
    "champion_selection": monitoring_sql.CHAMPION_SELECTION,
    "site_hindcast_metrics": monitoring_sql.SITE_HINDCAST_METRICS,
    "forecast_skill": monitoring_sql.FORECAST_SKILL,
    "storm_warnings": monitoring_sql.STORM_WARNINGS,
    "stream_nowcast_upsert": daily_tables_sql.STREAM_NOWCAST_UPSERT,
    "stream_weather_upsert": daily_tables_sql.STREAM_WEATHER_UPSERT,
    "stream_feature_refresh": daily_tables_sql.STREAM_FEATURE_REFRESH,
    "stream_solar_join": live_readings_sql.STREAM_SOLAR_JOIN,
    "stream_solar_daily_means": live_readings_sql.STREAM_SOLAR_DAILY_MEANS,
    "stream_latest_reading": live_readings_sql.STREAM_LATEST_READING,
    "stream_quality_monitor": live_readings_sql.STREAM_QUALITY_MONITOR,
    "stream_hindcast_counts": forecasts_sql.STREAM_HINDCAST_COUNTS,
    "stream_forecast_settlement": settlement_sql.STREAM_FORECAST_SETTLEMENT,
    "stream_dashboard_publish": dashboard_sql.STREAM_DASHBOARD_PUBLISH,
}
