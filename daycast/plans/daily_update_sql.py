"""DuckDB reference queries for the ``daily_update`` jobs."""

from daycast.plans import shared_sql as sql

_LATEST_WEATHER = f"(FROM {sql.WEATHER_DAYS} JOIN {sql.RUN_DATES} USING (site_id) WHERE obs_date = run_date)"

DAILY_FEATURE_UPDATE = f"""
    SELECT * FROM {sql.upsert(sql.STORED_INDEX, sql.LATEST_NOWCAST_DAYS, sql.INDEX_COLUMNS)}
    LEFT JOIN {sql.upsert(sql.STORED_WEATHER, _LATEST_WEATHER, sql.WEATHER_COLUMNS)} USING (site_id, obs_date)"""

DAILY_UPDATE_CATCH_UP = f"""
    WITH states AS (
        SELECT fetch_id, obs_date, [{sql.INDEX_COLUMNS}] AS written,
               lag([{sql.INDEX_COLUMNS}]) OVER (PARTITION BY site_id, obs_date ORDER BY fetched_at NULLS FIRST, fetch_id)
                   AS found
        FROM (FROM {sql.NOWCAST_DAYS} UNION ALL BY NAME FROM {sql.STORED_INDEX}))
    SELECT fetch_id, site_id, max(obs_date) AS latest_date,
           (count(written) FILTER (found IS NULL))::INT AS inserted,
           (count(found) FILTER (found IS DISTINCT FROM written))::INT AS updated,
           (count(found) FILTER (found IS NOT DISTINCT FROM written))::INT AS unchanged
    FROM index_files LEFT JOIN states USING (fetch_id)
    WHERE feed = 'nowcast'
    GROUP BY ALL"""

INCREMENTAL_FEATURE_REFRESH = f"""
    WITH delivered AS MATERIALIZED {sql.latest_per_key(sql.NOWCAST_DAYS, "site_id, obs_date")},
    features AS (
        SELECT f.*, d.site_id IS NOT NULL AS upserted
        FROM {sql.index_features(sql.upsert(sql.STORED_INDEX, "(FROM delivered)", sql.INDEX_COLUMNS))} f
        LEFT JOIN delivered d USING (site_id, obs_date))
    SELECT site_id, obs_date, upserted, {sql.KP_FEATURES} FROM features f
    WHERE EXISTS (FROM features u WHERE u.upserted AND u.site_id = f.site_id AND f.row_no - u.row_no BETWEEN 0 AND 3)"""
