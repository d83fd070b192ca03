"""DuckDB SQL equivalents of the final output of the ``forecasts`` streaming jobs that do not require a model."""

from daycast.plans import shared_sql as sql

STREAM_HINDCAST_COUNTS = f"""
    SELECT target_date, horizon_days, {sql.CONFUSION_AGGREGATES}, count(*) - count(probability + ap) AS unscored
    FROM {sql.CURRENT_FORECASTS} f LEFT JOIN {sql.STORED_INDEX} g ON g.site_id = f.site_id AND obs_date = target_date
    GROUP BY ALL"""
