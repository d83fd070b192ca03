"""DuckDB SQL equivalents of the ``data_quality`` jobs."""

from daycast.domain import INDEX_VALUES, KP_SLOTS
from daycast.plans import shared_sql as sql

_INDEX_BOUNDS = {name: 9 if name in KP_SLOTS else 400 for name in INDEX_VALUES}
_WEATHER_BOUNDS = {
    "cloud_cover_mean": 100,
    "precipitation_sum": "NULL",
    "sunshine_duration": "NULL",
}
_SOLAR_BOUNDS = (
    ("vsw", 200, 2000),
    ("bz", -100, 100),
    ("density", 0.01, 500),
    ("pressure", 0, 100),
)


def _range_report(relation: str, upper_bounds: dict[str, object], by: str = "") -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {by and f"{by},"} '{name}' AS column_name, 0::DOUBLE AS min_value, {upper_bound}::DOUBLE AS max_value,
               count(*) AS element_count, count(*) - count({name}) AS missing_count,
               count(*) FILTER ({name} < 0 OR {name} > {upper_bound}) AS unexpected_count,
               100 * unexpected_count / nullif(count({name}), 0) AS unexpected_percent, unexpected_count = 0 AS success
        FROM {relation} {by and f"GROUP BY {by}"}"""
        for name, upper_bound in upper_bounds.items()
    )


def _date_gaps(relation: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days
        FROM (SELECT *, obs_date - (row_number() OVER (PARTITION BY {keys} ORDER BY obs_date))::INT AS island
              FROM {sql.date_spine(relation, keys)} ANTI JOIN {relation} USING ({keys}, obs_date))
        GROUP BY {keys}, island)"""


_SOLAR_RANGE_CHECK_TEMPLATE = """
    SELECT 'between', '{0[0]}', count(*), count(*) FILTER ({0[0]} NOT BETWEEN '{0[1]}'::FLOAT AND '{0[2]}'::FLOAT)
    FROM features"""

_FAILED_COLUMN_EXPRS = sql.format_each(
    "CASE WHEN {0[0]} NOT BETWEEN 0 AND {0[1]} THEN '{0[0]}' END", _INDEX_BOUNDS.items()
)

INDEX_QUALITY_REPORT = _range_report(sql.STORED_INDEX, _INDEX_BOUNDS)

WEATHER_QUALITY_REPORT = _range_report(
    sql.STORED_WEATHER, _WEATHER_BOUNDS, by="site_id"
)

SOLAR_QUALITY_REPORT = f"""
    WITH features AS MATERIALIZED {sql.SOLAR_FEATURE_TABLE}
    SELECT *, coalesce(unexpected_count = 0, true) AS success
    FROM (SELECT 'not_null' AS rule_name, 'obs_date' AS column_name, count(*) AS element_count,
                 count(*) - count(obs_date) AS unexpected_count FROM features
          UNION ALL {sql.format_each(_SOLAR_RANGE_CHECK_TEMPLATE, _SOLAR_BOUNDS, " UNION ALL ")}
          UNION ALL SELECT 'exists', column_name, NULL, NULL
                    FROM (DESCRIBE SELECT * EXCLUDE (probe_id) FROM {sql.SOLAR_FEATURE_TABLE}))"""

QUALITY_QUARANTINE = f"""
    SELECT site_id, obs_date, CASE WHEN failed_count = 0 THEN 'accepted' ELSE 'quarantine' END AS destination,
           failed_count, failed_columns
    FROM (SELECT *, list_count([{_FAILED_COLUMN_EXPRS}])::INT AS failed_count, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed_columns
          FROM {sql.STORED_INDEX})"""

COVERAGE_SUMMARY = f"""
    WITH present AS (
        SELECT 'geomagnetic_daily' AS table_name, site_id AS entity_id, obs_date FROM geomagnetic_daily
        UNION ALL SELECT 'weather_daily', site_id, obs_date FROM weather_daily
        UNION ALL SELECT 'solar_daily', probe_id, obs_date FROM solar_daily),
    gaps AS (
        SELECT table_name, entity_id, max(gap_days) AS longest
        FROM {_date_gaps("present", "table_name, entity_id")} GROUP BY ALL)
    SELECT table_name, entity_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
           (last_date - first_date + 1)::INT AS expected_days, count(*)::INT AS present_days,
           expected_days - present_days AS missing_days, coalesce(max(longest), 0) AS longest_gap,
           present_days / expected_days AS coverage
    FROM present LEFT JOIN gaps USING (table_name, entity_id)
    GROUP BY table_name, entity_id"""

COVERAGE_GAPS = f"SELECT * FROM {_date_gaps('geomagnetic_daily', 'site_id')}"

INDEX_CONSISTENCY = f"""
    SELECT site_id, obs_date, ap, list_avg([{sql.format_each("ap{0}::DOUBLE", range(1, 9))}]) AS slot_mean,
           (ap >= 15) <> (slot_mean >= 15) AS flips_label
    FROM {sql.STORED_INDEX}
    WHERE {sql.format_each("ap{0} >= 0", range(1, 9), " AND ")} AND ap >= 0 AND abs(ap - slot_mean) > 0.5"""

NOWCAST_REVISIONS = f"""
    SELECT (n.fetched_at::DATE - obs_date)::INT AS age_days, count(*) AS deliveries,
           count(*) FILTER (n.ap <> a.ap) AS revised, count(*) FILTER ((n.ap >= 15) <> (a.ap >= 15)) AS label_flips,
           avg(abs(n.ap::DOUBLE - a.ap)) AS mean_abs_revision
    FROM {sql.NOWCAST_DAYS} n JOIN {sql.ARCHIVE_DAYS} a USING (site_id, obs_date)
    WHERE a.ap >= 0 GROUP BY age_days"""
