"""DuckDB reference queries for the ``backfill`` jobs."""

from daycast.domain import INDEX_VALUES, SOLAR_VALUES, WEATHER_VALUES
from daycast.plans import shared_sql as sql


def _weather_since_first_index_day(index_relation: str) -> str:
    return f"""(
        FROM {sql.WEATHER_DAYS} JOIN (SELECT site_id, min(obs_date) AS first_day FROM {index_relation} GROUP BY ALL)
        USING (site_id) WHERE obs_date >= first_day)"""


_ARCHIVE_MEANS = f"""(
    SELECT probe_id, epoch_at::DATE AS obs_date, {sql.format_each("avg({0}) AS {0}", SOLAR_VALUES)}
    FROM {sql.ARCHIVE_HOURS} GROUP BY ALL)"""

INDEX_BACKFILL = (
    f"SELECT * FROM {sql.upsert(sql.STORED_INDEX, sql.ARCHIVE_DAYS, sql.INDEX_COLUMNS)}"
)

INDEX_CSV_BACKFILL = f"""
    SELECT site_id, obs_date, {sql.INDEX_COLUMNS}
    FROM {sql.latest_per_key(sql.drop_nulls(sql.CSV_LINES), "site_id, obs_date", f"{sql.LATEST_FETCH_ORDER}, line_no DESC")}"""

WEATHER_BACKFILL = f"""
    SELECT * FROM {sql.upsert(sql.STORED_WEATHER, _weather_since_first_index_day("geomagnetic_daily"), sql.WEATHER_COLUMNS)}"""

SOLAR_BACKFILL = f"SELECT * FROM {sql.drop_nulls(sql.solar_features(_ARCHIVE_MEANS))}"

FULL_BACKFILL = f"""
    WITH index_days AS MATERIALIZED {sql.ARCHIVE_DAYS}
    SELECT table_name, entity_id, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM (SELECT 'geomagnetic' AS table_name, site_id AS entity_id, obs_date FROM index_days
          UNION ALL SELECT 'weather', site_id, obs_date FROM {_weather_since_first_index_day("index_days")}
          UNION ALL SELECT 'solar', probe_id, obs_date FROM ({SOLAR_BACKFILL}))
    GROUP BY ALL"""

UPSERT_CHANGE_REPORT = f"""
    SELECT site_id, obs_date, fetch_id,
           CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
           CASE WHEN is_new THEN '' ELSE differing END AS changed_columns
    FROM (SELECT site_id, obs_date, fetch_id, s.site_id IS NULL AS is_new,
                 concat_ws(',', {sql.format_each("CASE WHEN n.{0} IS DISTINCT FROM s.{0} THEN '{0}' END", WEATHER_VALUES)})
                     AS differing
          FROM {sql.WEATHER_DAYS} n LEFT JOIN weather_daily s USING (site_id, obs_date))"""

TABLE_VERSION_COMPARE = f"""
    SELECT site_id, count(v1.site_id) AS rows_v1, count(*) AS rows_v2,
           count(v1.site_id) FILTER ({sql.format_each("v1.{0} IS DISTINCT FROM v2.{0}", INDEX_VALUES, " OR ")})
               AS changed_rows,
           count(*) FILTER ((v1.ap >= 15) <> (v2.ap >= 15)) AS label_flips
    FROM ({INDEX_BACKFILL}) v2 LEFT JOIN {sql.STORED_INDEX} v1 USING (site_id, obs_date)
    GROUP BY ALL"""
