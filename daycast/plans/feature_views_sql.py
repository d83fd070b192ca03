"""DuckDB SQL equivalents of the ``feature_views`` jobs."""

from daycast.plans import shared_sql as sql

_WEATHER_VIEW = f"(FROM {sql.STORED_INDEX} LEFT JOIN {sql.STORED_WEATHER} USING (site_id, obs_date))"
_LATEST_DATE = "(SELECT max(obs_date) FROM geomagnetic_daily)"

GEOMAGNETIC_FEATURES = (
    f"SELECT site_id, obs_date, {sql.KP_FEATURES}, {sql.AP_LAGS} FROM {sql.MODEL_ROWS}"
)

FEATURE_VIEW_WEATHER = f"SELECT * FROM {_WEATHER_VIEW}"

FEATURE_VIEW_SOLAR = f"""
    SELECT v.*, vsw_lag1, vsw_lag2, bz_lag1, bz_lag2, pressure_lag1,
           bz_3d_mean, bz_7d_min, vsw_3d_mean, pressure_3d_max, vbz_neg
    FROM {_WEATHER_VIEW} v LEFT JOIN sites USING (site_id) LEFT JOIN {sql.SOLAR_FEATURE_TABLE} USING (probe_id, obs_date)"""

VIEW_JOIN_COVERAGE = """
    SELECT site_id, count(*) AS index_days, count(*) FILTER (has_weather) AS weather_days,
           count(*) FILTER (has_solar) AS solar_days, count(*) FILTER (has_weather AND has_solar) AS all_source_days,
           min(obs_date) FILTER (has_weather AND has_solar) AS first_date,
           max(obs_date) FILTER (has_weather AND has_solar) AS last_date
    FROM (SELECT site_id, obs_date,
                 EXISTS (FROM weather_daily w WHERE w.site_id = g.site_id AND w.obs_date = g.obs_date) AS has_weather,
                 EXISTS (FROM sites s JOIN solar_daily d USING (probe_id)
                         WHERE s.site_id = g.site_id AND d.obs_date = g.obs_date) AS has_solar
          FROM geomagnetic_daily g)
    GROUP BY site_id"""

BATCH_WINDOW_READ = f"""
    SELECT * EXCLUDE (ap), (count(*) OVER (PARTITION BY site_id))::INT AS window_rows, window_rows >= 7 AS enough_rows
    FROM {_WEATHER_VIEW} WHERE obs_date >= {_LATEST_DATE} - 7 AND obs_date < {_LATEST_DATE}"""

LATEST_FEATURE_ROW = f"""
    SELECT *, ({_LATEST_DATE} - obs_date)::INT AS days_behind FROM {sql.latest_per_key(_WEATHER_VIEW, "site_id", "obs_date DESC")}"""

INFERENCE_FEATURE_ROWS = f"""
    WITH scored AS (
        SELECT site_id, run_date - 1 AS obs_date
        FROM (SELECT site_id, obs_date, max(obs_date) OVER (PARTITION BY site_id) AS run_date FROM geomagnetic_daily) g
        WHERE g.obs_date BETWEEN run_date - 7 AND run_date - 1
        GROUP BY site_id, run_date HAVING count(*) = 7)
    SELECT site_id, obs_date, {sql.SLOT_COLUMNS}, {sql.WEATHER_COLUMNS}, {sql.KP_FEATURES}
    FROM {sql.MODEL_ROWS} JOIN scored USING (site_id, obs_date)"""
