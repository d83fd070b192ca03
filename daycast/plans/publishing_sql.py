"""DuckDB SQL equivalents of the ``publishing`` jobs."""

from daycast.plans import shared_sql as sql

_LATEST_RUN = f"""(
    FROM {sql.CURRENT_FORECASTS}
    QUALIFY target_date - horizon_days = max(target_date - horizon_days) OVER (PARTITION BY site_id))"""

# Cast via VARCHAR so that the double's shortest decimal representation is rounded, half away from zero.
_ONE_DECIMAL_TEMPLATE = "round(({0})::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR"

CONTEXT_EXPORT = f"""
    SELECT site_id, strftime(obs_date, '%Y-%m-%d') AS date_text, ap::DOUBLE AS ap, greatest({sql.KP_COLUMNS})::DOUBLE AS kp_max,
           cloud_cover_mean::DOUBLE AS cloud_cover, precipitation_sum::DOUBLE AS precipitation
    FROM (FROM {sql.LATEST_NOWCAST_DAYS} QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY obs_date DESC) <= 5)
    JOIN {sql.WEATHER_DAYS} USING (site_id, obs_date)"""

PREDICTION_EXPORT = f"""
    SELECT site_id, horizon_days, epoch_ms(target_date::TIMESTAMP) AS timestamp_ms, probability FROM {_LATEST_RUN}"""

PREDICTION_UPSERT = f"""
    SELECT site_id, target_date, horizon_days, forecast_id, model_version, probability, 15 AS ap_threshold,
           (probability >= 0.5)::INT AS prediction
    FROM {sql.CURRENT_FORECASTS}"""

DASHBOARD_RISK_CARDS = f"""
    SELECT site_id, horizon_days, target_date, probability, 'Day +' || horizon_days AS day_label,
           {sql.RISK_CATEGORY_EXPR} AS category, {_ONE_DECIMAL_TEMPLATE.format("100 * probability")} || '%' AS percent_text
    FROM {_LATEST_RUN} WHERE probability IS NOT NULL"""

DASHBOARD_CONTEXT_CARDS = f"""
    SELECT site_id, date_text::DATE AS obs_date, {_ONE_DECIMAL_TEMPLATE.format("ap")} AS ap_text,
           {_ONE_DECIMAL_TEMPLATE.format("kp_max")} AS kp_max_text,
           {_ONE_DECIMAL_TEMPLATE.format("cloud_cover")} || '%' AS cloud_cover_text,
           {_ONE_DECIMAL_TEMPLATE.format("precipitation")} || ' mm' AS precipitation_text
    FROM ({CONTEXT_EXPORT})"""

MAP_INTENSITY = """
    SELECT *, CASE WHEN max(map_value) OVER () <= 0 THEN sqrt(0.5)
                   WHEN map_value >= 0 THEN sqrt(map_value / max(map_value) OVER ()) END AS intensity
    FROM (SELECT site_id, latitude, longitude,
                 coalesce(aqi::DOUBLE, CASE WHEN NOT isnan(pm25) THEN pm25 END, 50) AS map_value
          FROM sites)"""
