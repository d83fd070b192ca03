"""DuckDB SQL equivalents of the ``diagnostics`` jobs that do not require a model."""

from daycast.plans import shared_sql as sql

FEATURE_DRIFT = f"""
    WITH cells AS (
        FROM (SELECT obs_date < {sql.RATIO_CUTOFF} AS trains, {sql.SLOT_COLUMNS}, {sql.WEATHER_COLUMNS}, {sql.KP_FEATURES}
              FROM {sql.MODEL_ROWS})
        UNPIVOT INCLUDE NULLS (cell FOR feature IN ({sql.SLOT_COLUMNS}, {sql.WEATHER_COLUMNS}, {sql.KP_FEATURES}))),
    binned AS (
        SELECT feature, trains,
               count(cell) FILTER (trains) OVER (PARTITION BY feature ORDER BY cell)
                   - count(cell) FILTER (trains) OVER (PARTITION BY feature, cell) AS smaller,
               greatest(count(cell) FILTER (trains) OVER (PARTITION BY feature), 1) AS present,
               CASE WHEN cell IS NOT NULL THEN least(smaller * 10 // present, 9) END AS decile
        FROM cells),
    shares AS (
        SELECT *, (old + 0.5)::DOUBLE / sum(old + 0.5) OVER (PARTITION BY feature) AS p,
               (new + 0.5)::DOUBLE / sum(new + 0.5) OVER (PARTITION BY feature) AS q
        FROM (SELECT feature, decile, count(*) FILTER (trains) AS old, count(*) FILTER (NOT trains) AS new
              FROM binned GROUP BY ALL))
    SELECT feature, sum(old * (decile IS NULL)::INT) / nullif(sum(old), 0) AS baseline_missing,
           sum(new * (decile IS NULL)::INT) / nullif(sum(new), 0) AS current_missing,
           CASE WHEN sum(old) > 0 AND sum(new) > 0 THEN sum((q - p) * ln(q / p)) END AS psi
    FROM shares GROUP BY feature"""

_ARCHIVE_RECORDS = sql.latest_per_key(
    f"(FROM {sql.INDEX_LINES} WHERE obs_date IS NOT NULL AND feed = 'archive')",
    "site_id, obs_date",
    f"{sql.LATEST_FETCH_ORDER}, line_no DESC",
)

SOLAR_ACTIVITY_SCREENING = f"""
    WITH days AS MATERIALIZED (
        SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY obs_date) AS row_no,
               TRY_CAST(fields[24:27] AS DOUBLE[]) AS figures
        FROM {_ARCHIVE_RECORDS}),
    cases AS (
        SELECT unnest(['ap', 'sn', 'f107_obs', 'f107_adj']) AS indicator, unnest(d.figures) AS figure,
               (later.row_no - d.row_no)::INT AS horizon_days, later.figures[1] >= 15 AS storm
        FROM days d JOIN days later ON later.site_id = d.site_id AND later.row_no - d.row_no BETWEEN 1 AND 5
        WHERE list_min(d.figures) >= 0 AND later.figures[1] >= 0),
    ranked AS (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
        FROM cases WINDOW ascending AS (PARTITION BY indicator, horizon_days ORDER BY figure))
    SELECT indicator, horizon_days, count(*) FILTER (storm) AS positives, count(*) FILTER (NOT storm) AS negatives,
           (avg(mean_rank) FILTER (storm) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
    FROM ranked GROUP BY indicator, horizon_days"""
