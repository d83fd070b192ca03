"""DuckDB subqueries shared by the reference SQL of several jobs.

The reference SQL expresses results as directly as possible, using self-joins and whole-series windows, and shares
no logic with the Spark code. It reads each input table from a view of the same name.
"""

from collections.abc import Iterable

from daycast.domain import (
    HORIZONS,
    INDEX_VALUES,
    KP_SLOTS,
    PLASMA_VALUES,
    SOLAR_VALUES,
    WEATHER_VALUES,
)

LATEST_FETCH_ORDER = "fetched_at DESC, fetch_id DESC"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"
LAGS = (1, 2, 3)


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format the template with each item as ``{0}`` and join the results."""
    return separator.join(template.format(item) for item in items)


def _nan_to_null(table: str, columns: Iterable[str]) -> str:
    return f"(SELECT * REPLACE ({format_each('CASE WHEN NOT isnan({0}) THEN {0} END AS {0}', columns)}) FROM {table})"


def parse_number(expr: str) -> str:
    """Build SQL that parses a string in plain decimal notation as a float; other strings become null."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN TRY_CAST({expr} AS FLOAT) END"


def parse_date(year: str, month: str, day: str) -> str:
    """Build SQL that parses year, month and day digit strings as a date; invalid dates become null."""
    return f"""
        CASE WHEN regexp_full_match({year} || '/' || {month} || '/' || {day}, '[0-9]{{4}}/[0-9]+/[0-9]+')
                  AND {year} <> '0000'
             THEN TRY_CAST({year} || '-' || ltrim({month}, '0') || '-' || ltrim({day}, '0') AS DATE) END"""


def latest_per_key(relation: str, keys: str, order_by: str = LATEST_FETCH_ORDER) -> str:
    """Build SQL that deduplicates by key, keeping the first row in the given sort order."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def upsert(target: str, source: str, columns: str) -> str:
    """Build SQL for the result of upserting ``source`` into ``target`` by site and date."""
    return f"""(
        WITH loaded AS MATERIALIZED {source}
        SELECT site_id, obs_date, {columns} FROM loaded
        UNION ALL
        SELECT site_id, obs_date, {columns} FROM {target} ANTI JOIN loaded USING (site_id, obs_date))"""


def forward_fill(
    relation: str, keys: str, time_column: str, columns: Iterable[str]
) -> str:
    """Build SQL that forward-fills each time series and adds ``filled_count``."""
    return f"""(
        SELECT {keys}, {time_column}, {format_each("last_value(r.{0} IGNORE NULLS) OVER past AS {0}", columns)},
               {format_each("(r.{0} IS NULL AND count(r.{0}) OVER past > 0)::INT", columns, " + ")} AS filled_count
        FROM {relation} r
        WINDOW past AS (PARTITION BY {keys} ORDER BY {time_column} ROWS UNBOUNDED PRECEDING))"""


def date_spine(relation: str, keys: str) -> str:
    """Build SQL that generates every date from the first to the last of each series."""
    return f"""(
        SELECT {keys}, first_day + unnest(range(last_day - first_day + 1))::INT AS obs_date
        FROM (SELECT {keys}, min(obs_date) AS first_day, max(obs_date) AS last_day FROM {relation} GROUP BY ALL))"""


def solar_features(relation: str, keys: str = "probe_id") -> str:
    """Build SQL that computes the 19 solar features over a date spine."""
    lags = ", ".join(
        f"(lag({c}, {k}) OVER w)::FLOAT AS {c}_lag{k}"
        for c in ("vsw", "bz", "pressure")
        for k in LAGS
    )
    return f"""(
        WITH solar_days AS MATERIALIZED {relation}
        SELECT {keys}, obs_date, {format_each("d.{0}::FLOAT AS {0}", SOLAR_VALUES)}, {lags},
               (CASE WHEN count(bz) OVER w3 = 3 THEN avg(bz) OVER w3 END)::FLOAT AS bz_3d_mean,
               (CASE WHEN count(bz) OVER w7 = 7 THEN min(bz) OVER w7 END)::FLOAT AS bz_7d_min,
               (CASE WHEN count(vsw) OVER w3 = 3 THEN avg(vsw) OVER w3 END)::FLOAT AS vsw_3d_mean,
               (CASE WHEN count(pressure) OVER w3 = 3 THEN max(pressure) OVER w3 END)::FLOAT AS pressure_3d_max,
               (d.vsw::DOUBLE * d.bz)::FLOAT AS vbz,
               (d.vsw::DOUBLE * CASE WHEN d.bz > 0 THEN 0 ELSE d.bz END)::FLOAT AS vbz_neg
        FROM {date_spine("solar_days", keys)} LEFT JOIN solar_days d USING ({keys}, obs_date)
        WINDOW w AS (PARTITION BY {keys} ORDER BY obs_date),
               w3 AS (PARTITION BY {keys} ORDER BY obs_date ROWS 2 PRECEDING),
               w7 AS (PARTITION BY {keys} ORDER BY obs_date ROWS 6 PRECEDING))"""


def drop_nulls(relation: str) -> str:
    """Build SQL that drops rows with a null in any column."""
    return f"(SELECT * FROM {relation} WHERE COLUMNS(*) IS NOT NULL)"


def index_features(relation: str) -> str:
    """Build SQL that adds Kp aggregates, lags, leads, labels and per-site row numbers to daily geomagnetic data."""
    lags = ", ".join(
        f"lag({c}, {k}) OVER w AS {c}_lag_{k}"
        for c in ("kp_mean", "kp_max", "ap")
        for k in LAGS
    )
    return f"""(
        SELECT *, {lags},
               {format_each("lead(ap, {0}) OVER w AS ap_lead_{0}, (lead(ap, {0}) OVER w >= 15)::INT AS y_{0}", HORIZONS)},
               (row_number() OVER w)::INT AS row_no, count(*) OVER (PARTITION BY site_id) AS site_rows
        FROM (SELECT *, list_avg([{KP_COLUMNS}])::FLOAT AS kp_mean, list_max([{KP_COLUMNS}]) AS kp_max FROM {relation})
        WINDOW w AS (PARTITION BY site_id ORDER BY obs_date))"""


KP_COLUMNS = format_each("{0}", KP_SLOTS)
SLOT_COLUMNS = format_each("{0}", INDEX_VALUES[:-1])
INDEX_COLUMNS = format_each("{0}", INDEX_VALUES)
WEATHER_COLUMNS = format_each("{0}", WEATHER_VALUES)
KP_FEATURES = f"kp_mean, kp_max, {format_each('kp_mean_lag_{0}', LAGS)}, {format_each('kp_max_lag_{0}', LAGS)}"
AP_LAGS = format_each("ap_lag_{0}", LAGS)
LABELS = format_each("y_{0}", HORIZONS)
PRESSURE_EXPR = "1.6726e-6 * density::DOUBLE * vsw::DOUBLE * vsw::DOUBLE"
RISK_CATEGORY_EXPR = """
    CASE WHEN probability < 0.2 THEN 'Very unlikely' WHEN probability < 0.4 THEN 'Moderate chance'
         WHEN probability < 0.6 THEN 'Likely' ELSE 'Very likely' END"""
CONFUSION_AGGREGATES = """
    count(*) FILTER (probability >= 0.5 AND ap >= 15) AS tp, count(*) FILTER (probability >= 0.5 AND ap < 15) AS fp,
    count(*) FILTER (probability < 0.5 AND ap >= 15) AS fn, count(*) FILTER (probability < 0.5 AND ap < 15) AS tn"""

STORED_INDEX = _nan_to_null("geomagnetic_daily", INDEX_VALUES)
STORED_WEATHER = _nan_to_null("weather_daily", WEATHER_VALUES)
STORED_SOLAR = _nan_to_null("solar_daily", SOLAR_VALUES)
PLASMA = _nan_to_null("plasma_readings", PLASMA_VALUES)
MAG = _nan_to_null("mag_readings", ["bz_gsm"])
FORECAST_LOG = _nan_to_null("forecast_log", ["probability"])

CURRENT_FORECASTS = latest_per_key(
    FORECAST_LOG, "site_id, target_date, horizon_days", "forecast_id DESC"
)
CURRENT_PLASMA = latest_per_key(
    f"(FROM {PLASMA} WHERE time_tag IS NOT NULL)",
    "probe_id, time_tag",
    "reading_id DESC",
)
SOLAR_FEATURE_TABLE = drop_nulls(solar_features(STORED_SOLAR))
MODEL_ROWS = f"(FROM {index_features(STORED_INDEX)} LEFT JOIN {STORED_WEATHER} USING (site_id, obs_date))"
RATIO_CUTOFF = """(
    SELECT obs_date FROM geomagnetic_daily
    QUALIFY row_number() OVER (ORDER BY obs_date) = count(*) OVER () * 4 // 5 + 1)"""

# All lines that are not blank after stripping comments. A line is a valid record if obs_date is not null.
INDEX_LINES = f"""(
    SELECT fetch_id, site_id, fetched_at, feed, line_no, fields,
           CASE WHEN len(fields) = 28 AND list_bool_and([regexp_full_match(f, '{NUMBER_PATTERN}') FOR f IN fields])
                THEN {parse_date("fields[1]", "fields[2]", "fields[3]")} END AS obs_date
    FROM (SELECT *, regexp_extract_all(split_part(line, '#', 1), '[^ \\t]+') AS fields
          FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
                FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\\r?\\n') AS lines FROM index_files)))
    WHERE len(fields) > 0)"""

INDEX_DAYS = f"""(
    SELECT fetch_id, site_id, fetched_at, feed, obs_date,
           {", ".join(f"TRY_CAST(fields[{i}] AS FLOAT) AS {name}" for i, name in enumerate(INDEX_VALUES, 8))}
    FROM {latest_per_key(f"(FROM {INDEX_LINES} WHERE obs_date IS NOT NULL)", "fetch_id, obs_date", "line_no DESC")})"""

RECENT_COMPLETE_DAYS = f"""(
    FROM (FROM {INDEX_DAYS} QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY obs_date DESC) <= 7)
    WHERE least({INDEX_COLUMNS}) >= 0)"""

ARCHIVE_DAYS = latest_per_key(
    f"(FROM {INDEX_DAYS} WHERE feed = 'archive')", "site_id, obs_date"
)
NOWCAST_DAYS = f"(FROM {RECENT_COMPLETE_DAYS} WHERE feed = 'nowcast')"
_LATEST_NOWCASTS = latest_per_key(
    "(FROM index_files WHERE feed = 'nowcast')", "site_id"
)
LATEST_NOWCAST_DAYS = (
    f"(FROM {NOWCAST_DAYS} SEMI JOIN {_LATEST_NOWCASTS} USING (fetch_id))"
)
RUN_DATES = f"(SELECT site_id, max(obs_date) AS run_date FROM {LATEST_NOWCAST_DAYS} GROUP BY site_id)"

WEATHER_STEPS = _nan_to_null(
    f"""(
    SELECT fetch_id, site_id, fetched_at, interval_seconds,
           start_at + to_seconds(unnest(range(len(cloud_cover_mean))) * interval_seconds) AS step_at,
           {format_each("unnest({0}) AS {0}", WEATHER_VALUES)}
    FROM (SELECT *, greatest(0, ceil((epoch_us(end_at) - epoch_us(start_at)) / 1e6 / interval_seconds)) AS steps
          FROM weather_payloads WHERE interval_seconds > 0 AND start_at IS NOT NULL AND end_at IS NOT NULL)
    WHERE {format_each("len({0}) = steps", WEATHER_VALUES, " AND ")})""",
    WEATHER_VALUES,
)

WEATHER_DAYS = latest_per_key(
    drop_nulls(
        f"(SELECT *, step_at::DATE AS obs_date FROM {WEATHER_STEPS} WHERE interval_seconds = 86400)"
    ),
    "site_id, obs_date",
)

_REQUIRED_COLUMNS = [
    "YYYY",
    "MM",
    "DD",
    *(f"Kp{slot}" for slot in range(1, 9)),
    *INDEX_VALUES[8:16],
    "Ap",
]

CSV_FILES = f"""(
    SELECT *, [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(header, name)] AS absent
    FROM (SELECT *, [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header
          FROM (SELECT *, regexp_split_to_array(coalesce(body, ''), '\\r?\\n') AS lines FROM index_csv_files)))"""

_CELL_EXPRS = [
    f"trim(cells[list_position(header, '{name}')], ' ')" for name in _REQUIRED_COLUMNS
]

CSV_LINES = f"""(
    SELECT fetch_id, site_id, fetched_at, line_no, {parse_date(*_CELL_EXPRS[:3])} AS obs_date,
           {", ".join(f"{parse_number(cell)} AS {name}" for cell, name in zip(_CELL_EXPRS[3:], INDEX_VALUES))}
    FROM (SELECT fetch_id, site_id, fetched_at, header, string_split(unnest(lines), ',') AS cells,
                 generate_subscripts(lines, 1) AS line_no
          FROM {CSV_FILES} WHERE len(absent) = 0)
    WHERE line_no > 1)"""

_ARCHIVE_POSITIONS = """(
    SELECT probe_id, fetched_at, fetch_id, generate_subscripts(epochs, 1) AS place, unnest(epochs) AS epoch_at,
           unnest(v1800) AS vsw, unnest(bz_gsm1800) AS bz, unnest(n1800) AS density, unnest(pressure1800) AS pressure
    FROM solar_archive
    WHERE len(epochs) = len(v1800) AND len(epochs) = len(bz_gsm1800) AND len(epochs) = len(n1800)
      AND len(epochs) = len(pressure1800))"""

_FILL_TO_NULL_TEMPLATE = "CASE WHEN NOT list_contains([999.9, 999.99, 9999, 99.99, 'NaN'::DOUBLE]::FLOAT[], {0}) THEN {0} END AS {0}"

ARCHIVE_HOURS = forward_fill(
    f"""(
    SELECT probe_id, epoch_at, {format_each(_FILL_TO_NULL_TEMPLATE, SOLAR_VALUES)}
    FROM {latest_per_key(_ARCHIVE_POSITIONS, "probe_id, epoch_at", f"{LATEST_FETCH_ORDER}, place DESC")}
    WHERE epoch_at IS NOT NULL)""",
    "probe_id",
    "epoch_at",
    SOLAR_VALUES,
)


def _feed_readings(feed: str, required_columns: Iterable[str]) -> str:
    value_exprs = (
        f"""{parse_number(f"cells[list_position(header, '{name}')]") if name in required_columns else "NULL::FLOAT"} AS {name}"""
        for name in (*PLASMA_VALUES, "bz_gsm")
    )
    return f"""
    SELECT fetch_id, '{feed}' AS feed, row_no, probe_id, fetched_at,
           try_strptime(cells[list_position(header, 'time_tag')], '%Y-%m-%d %H:%M:%S.%g') AS time_tag,
           {", ".join(value_exprs)}
    FROM (SELECT fetch_id, probe_id, fetched_at, arrays[1] AS header, unnest(arrays) AS cells,
                 (generate_subscripts(arrays, 1) - 1)::INT AS row_no
          FROM (SELECT *, TRY_CAST(TRY_CAST({feed}_json AS JSON) AS VARCHAR[][]) AS arrays FROM solar_feed_files)
          WHERE list_has_all(arrays[1], {["time_tag", *required_columns]})
            AND list_has_all(['VARCHAR', 'NULL'], json_type(TRY_CAST({feed}_json AS JSON), '$[*][*]')))
    WHERE row_no > 0 AND time_tag IS NOT NULL
      AND regexp_full_match(cells[list_position(header, 'time_tag')], '....-..-.. ..:..:..[.]...')"""


FEED_READINGS = f"({_feed_readings('plasma', PLASMA_VALUES)} UNION ALL {_feed_readings('mag', ['bz_gsm'])})"
