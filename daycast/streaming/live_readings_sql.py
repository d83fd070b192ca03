"""DuckDB SQL equivalents of the final output of the ``live_readings`` streaming jobs."""

from daycast.domain import PLASMA_VALUES
from daycast.plans import shared_sql as sql

_LAST_KNOWN_TEMPLATE = """
    last(p.{0} ORDER BY time_tag, reading_id) FILTER (p.{0} IS NOT NULL) AS {0},
    max(time_tag) FILTER (p.{0} IS NOT NULL) AS {0}_at"""

STREAM_SOLAR_JOIN = f"""
    SELECT DISTINCT p.reading_id AS plasma_id, m.reading_id AS mag_id, probe_id, time_tag, speed AS vsw, bz_gsm AS bz,
           density, ({sql.PRESSURE_EXPR})::FLOAT AS pressure
    FROM {sql.PLASMA} p JOIN {sql.MAG} m USING (probe_id, time_tag)"""

STREAM_SOLAR_DAILY_MEANS = f"""
    SELECT probe_id, time_tag::DATE AS obs_date, count(*) AS reading_count, avg(vsw)::FLOAT AS vsw,
           avg(density)::FLOAT AS density, avg({sql.PRESSURE_EXPR})::FLOAT AS pressure
    FROM (SELECT *, speed AS vsw FROM {sql.CURRENT_PLASMA}) GROUP BY ALL"""

STREAM_LATEST_READING = f"""
    SELECT probe_id, max(time_tag) AS last_time, {sql.format_each(_LAST_KNOWN_TEMPLATE, PLASMA_VALUES)}
    FROM {sql.PLASMA} p WHERE time_tag IS NOT NULL GROUP BY probe_id"""

STREAM_QUALITY_MONITOR = f"""
    SELECT probe_id, received_at::DATE AS received_date, count(*) AS reading_count,
           count(*) - count(time_tag) AS null_times, count(*) - count(speed + density) AS missing_values,
           count(*) FILTER (speed NOT BETWEEN 200 AND 2000) AS bad_speed,
           count(*) FILTER (density NOT BETWEEN '0.01'::FLOAT AND 500) AS bad_density,
           null_times + bad_speed + bad_density = 0 AS success
    FROM (SELECT DISTINCT * FROM {sql.PLASMA}) GROUP BY probe_id, received_date"""
