"""DuckDB reference queries for the ``solar_wind`` jobs."""

from daycast.domain import PLASMA_VALUES, SOLAR_VALUES
from daycast.plans import shared_sql as sql


def _join_readings(plasma: str, mag: str, keys: str, order_by: str) -> str:
    return f"""(
        SELECT {keys}, time_tag, p.speed AS vsw, p.density, p.temperature, m.bz_gsm AS bz
        FROM {sql.latest_per_key(plasma, f"{keys}, time_tag", order_by)} p
        JOIN {sql.latest_per_key(mag, f"{keys}, time_tag", order_by)} m USING ({keys}, time_tag))"""


def _clean_readings(joined: str, keys: str) -> str:
    filled = sql.forward_fill(
        joined, keys, "time_tag", ("vsw", "density", "temperature", "bz")
    )
    return f"(SELECT {keys}, time_tag, vsw, bz, density, {sql.PRESSURE_EXPR} AS pressure FROM {sql.drop_nulls(filled)})"


def _daily_means(readings: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, time_tag::DATE AS obs_date, count(*) AS readings, {sql.format_each("avg({0}) AS {0}", SOLAR_VALUES)}
        FROM {readings} GROUP BY ALL)"""


_JOINED_LIVE_READINGS = _join_readings(
    sql.PLASMA, sql.MAG, "probe_id", "reading_id DESC"
)
_FETCH_COLUMNS = "fetch_id, probe_id, fetched_at"
_JOINED_FETCHED_READINGS = _join_readings(
    "(FROM fetched WHERE feed = 'plasma')",
    "(FROM fetched WHERE feed = 'mag')",
    _FETCH_COLUMNS,
    "row_no DESC",
)

SOLAR_ARCHIVE_HOURLY = f"SELECT * FROM {sql.ARCHIVE_HOURS}"

SOLAR_READING_JOIN = f"SELECT * FROM {_JOINED_LIVE_READINGS}"

PLASMA_FORWARD_FILL = f"SELECT * FROM {sql.forward_fill(sql.CURRENT_PLASMA, 'probe_id', 'time_tag', PLASMA_VALUES)}"

SOLAR_READING_PRESSURE = f"SELECT * REPLACE (pressure::FLOAT AS pressure) FROM {_clean_readings(_JOINED_LIVE_READINGS, 'probe_id')}"

SOLAR_DAILY_MEANS = f"""
    WITH means AS MATERIALIZED {_daily_means(_clean_readings(_JOINED_LIVE_READINGS, "probe_id"), "probe_id")}
    SELECT probe_id, obs_date, coalesce(readings, 0) AS reading_count, {sql.format_each("{0}::FLOAT AS {0}", SOLAR_VALUES)}
    FROM {sql.date_spine("means", "probe_id")} LEFT JOIN means USING (probe_id, obs_date)"""

SOLAR_WINDOW_FEATURES = f"SELECT * FROM {sql.solar_features(sql.STORED_SOLAR)}"

SOLAR_DROP_REPORT = f"""
    SELECT probe_id, count(*) AS rows_before, count(kept.obs_date) AS rows_after,
           count(*) - count(kept.obs_date) AS rows_dropped, min(kept.obs_date) AS first_kept,
           max(kept.obs_date) AS last_kept
    FROM {sql.date_spine("solar_daily", "probe_id")} LEFT JOIN {sql.SOLAR_FEATURE_TABLE} kept USING (probe_id, obs_date)
    GROUP BY ALL"""

SOLAR_NOWCAST_FEATURES = f"""
    WITH fetched AS MATERIALIZED {sql.FEED_READINGS}
    SELECT * EXCLUDE (fetched_at)
    FROM {sql.drop_nulls(sql.solar_features(_daily_means(_clean_readings(_JOINED_FETCHED_READINGS, _FETCH_COLUMNS), _FETCH_COLUMNS), _FETCH_COLUMNS))}
    WHERE obs_date = fetched_at::DATE - 1"""
