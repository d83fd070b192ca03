"""DuckDB SQL equivalents of the ``inference`` jobs that do not require a model."""

from daycast.plans import shared_sql as sql

_EIGHT_DAY_WEATHER = f"(FROM {sql.WEATHER_DAYS} JOIN runs USING (site_id) WHERE obs_date BETWEEN run_date - 7 AND run_date)"

INFERENCE_REFRESH_WINDOW = f"""
    WITH runs AS MATERIALIZED {sql.RUN_DATES}
    SELECT site_id, obs_date, run_date, {sql.SLOT_COLUMNS}, {sql.WEATHER_COLUMNS}
    FROM {sql.upsert(sql.STORED_INDEX, sql.LATEST_NOWCAST_DAYS, sql.INDEX_COLUMNS)}
    JOIN runs USING (site_id)
    LEFT JOIN {sql.upsert(sql.STORED_WEATHER, _EIGHT_DAY_WEATHER, sql.WEATHER_COLUMNS)} USING (site_id, obs_date)
    WHERE obs_date >= run_date - 7 AND obs_date < run_date
    QUALIFY count(*) OVER (PARTITION BY site_id) >= 7"""
