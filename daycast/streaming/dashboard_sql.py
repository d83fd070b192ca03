"""DuckDB SQL equivalent of the final output of the ``dashboard`` streaming job."""

from daycast.plans.publishing_sql import CONTEXT_EXPORT, PREDICTION_EXPORT

STREAM_DASHBOARD_PUBLISH = f"""
    SELECT site_id, 'predictions' AS document,
           (row_number() OVER (PARTITION BY site_id ORDER BY horizon_days))::INT AS position,
           epoch_ms(timestamp_ms)::DATE AS entry_date, horizon_days, probability
    FROM ({PREDICTION_EXPORT})
    UNION ALL BY NAME
    SELECT site_id, 'context' AS document,
           (row_number() OVER (PARTITION BY site_id ORDER BY date_text))::INT AS position,
           date_text::DATE AS entry_date, ap, kp_max, cloud_cover, precipitation
    FROM ({CONTEXT_EXPORT})"""
