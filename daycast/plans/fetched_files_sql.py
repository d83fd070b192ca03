"""DuckDB SQL equivalents of the ``fetched_files`` jobs."""

from daycast.domain import INDEX_VALUES, WEATHER_VALUES
from daycast.plans import shared_sql as sql

_NUMERIC_COLUMNS = (
    "days",
    "days_m",
    "bsr",
    "db",
    *INDEX_VALUES,
    "sn",
    "f107_obs",
    "f107_adj",
    "d",
)

INDEX_TEXT_TO_CSV = f"""
    SELECT fetch_id, site_id, line_no,
           year(obs_date)::INT AS yyyy, month(obs_date)::INT AS mm, day(obs_date)::INT AS dd,
           {", ".join(f"fields[{i}]::DOUBLE AS {name}" for i, name in enumerate(_NUMERIC_COLUMNS, 4))}
    FROM {sql.INDEX_LINES} WHERE feed = 'archive' AND obs_date IS NOT NULL"""

NOWCAST_COMPLETE_DAYS = (
    f"SELECT fetch_id, site_id, obs_date, {sql.INDEX_COLUMNS} FROM {sql.NOWCAST_DAYS}"
)

INDEX_FILE_AUDIT = f"""
    WITH recent AS (SELECT fetch_id, count(*) AS kept FROM {sql.RECENT_COMPLETE_DAYS} GROUP BY fetch_id)
    SELECT fetch_id, f.site_id, f.feed, count(obs_date)::INT AS record_lines,
           (count(line_no) - count(obs_date))::INT AS malformed_lines, count(DISTINCT obs_date)::INT AS distinct_dates,
           min(obs_date) AS first_date, max(obs_date) AS last_date, coalesce(max(kept), 0)::INT AS complete_recent_days,
           CASE WHEN count(obs_date) = 0 THEN 'empty' WHEN max(kept) IS NULL THEN 'no_complete_day' ELSE 'ok' END
               AS status
    FROM index_files f LEFT JOIN {sql.INDEX_LINES} USING (fetch_id) LEFT JOIN recent USING (fetch_id)
    GROUP BY ALL"""

CSV_REQUIRED_COLUMNS = f"""
    SELECT fetch_id, site_id, len(absent)::INT AS missing_count,
           coalesce(array_to_string(absent, ','), '') AS missing_columns, len(absent) = 0 AS accepted
    FROM {sql.CSV_FILES}"""

INDEX_DAY_LOOKUP = f"""
    SELECT fetch_id, f.site_id, obs_date,
           CASE WHEN body IS NULL THEN 'no_file' WHEN len(absent) > 0 THEN 'missing_columns'
                WHEN line_no IS NULL THEN 'no_data' ELSE 'found' END AS status,
           {sql.INDEX_COLUMNS}
    FROM (SELECT *, fetched_at::DATE - 1 AS obs_date FROM {sql.CSV_FILES}) f
    LEFT JOIN {sql.latest_per_key(sql.CSV_LINES, "fetch_id, obs_date", "line_no DESC")} USING (fetch_id, obs_date)"""

WEATHER_PAYLOAD_ROWS = f"""
    SELECT fetch_id, step_at, site_id, {sql.WEATHER_COLUMNS},
           {sql.format_each("{0} IS NOT NULL", WEATHER_VALUES, " AND ")} AS is_complete
    FROM {sql.WEATHER_STEPS}"""

SOLAR_FEED_PARSE = f"SELECT * EXCLUDE (fetched_at) FROM {sql.FEED_READINGS}"
