"""DuckDB reference queries for the ``training_sets`` jobs."""

from daycast.domain import HORIZONS
from daycast.plans import shared_sql as sql

_FEATURES = f"{sql.SLOT_COLUMNS}, {sql.WEATHER_COLUMNS}, {sql.KP_FEATURES}"

HORIZON_LABELS = f"""
    SELECT site_id, obs_date, {sql.format_each("ap_lead_{0}", HORIZONS)}, {sql.LABELS},
           {sql.format_each("coalesce(y_{0}, 0) AS y_zero_{0}", HORIZONS)}, site_rows - row_no >= 5 AS has_all_futures
    FROM {sql.MODEL_ROWS}"""

TRAINING_SET_RATIO_SPLIT = f"""
    SELECT site_id, obs_date, {_FEATURES}, {sql.LABELS},
           CASE WHEN obs_date < {sql.RATIO_CUTOFF} THEN 'train' ELSE 'test' END AS subset
    FROM {sql.MODEL_ROWS}"""

TRAINING_SET_CUTOFF_SPLIT = f"""
    SELECT site_id, obs_date, {_FEATURES}, {sql.AP_LAGS}, {sql.LABELS},
           CASE WHEN obs_date < DATE '2025-05-01' THEN 'train' ELSE 'test' END AS subset
    FROM {sql.MODEL_ROWS} WHERE row_no <= site_rows - 5"""

SITE_TIME_SPLIT = f"""
    SELECT site_id, obs_date, row_no, CASE WHEN row_no <= site_rows * 4 // 5 THEN 'train' ELSE 'test' END AS subset,
           site_rows * 4 // 5 - row_no BETWEEN 0 AND 4 AS in_embargo
    FROM {sql.MODEL_ROWS}"""

CLASS_BALANCE = f"""
    SELECT site_id, horizon_days, count(*) FILTER (trains AND y = 1) AS positives,
           count(*) FILTER (trains AND y = 0) AS negatives,
           positives / nullif(positives + negatives, 0) AS positive_ratio,
           negatives / greatest(positives, 1) AS positive_weight
    FROM (SELECT site_id, row_no <= site_rows * 4 // 5 AS trains, unnest({list(HORIZONS)}) AS horizon_days,
                 unnest([{sql.LABELS}]) AS y
          FROM {sql.MODEL_ROWS})
    GROUP BY site_id, horizon_days"""

_MEDIAN_TEMPLATE = (
    "list_sort(list({0}), 'ASC', 'NULLS LAST')[(count({0}) + 1) // 2] AS {0}"
)

IMPUTE_MISSING_FEATURES = f"""
    WITH features AS MATERIALIZED ({TRAINING_SET_RATIO_SPLIT}),
    medians AS MATERIALIZED (SELECT {sql.format_each(_MEDIAN_TEMPLATE, _FEATURES.split(", "))} FROM features WHERE subset = 'train')
    SELECT site_id, obs_date, {sql.format_each("coalesce(f.{0}, (SELECT {0} FROM medians)) AS {0}", _FEATURES.split(", "))},
           {sql.format_each("(f.{0} IS NULL)::INT AS {0}_missing", _FEATURES.split(", "))}
    FROM features f"""
