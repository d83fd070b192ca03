"""DuckDB reference SQL for the final output of the ``settlement`` streaming job."""

from daycast.plans import shared_sql as sql
from daycast.streaming.daily_tables_sql import STREAM_NOWCAST_UPSERT

_OUTCOME_TEMPLATE = """
    CASE WHEN {0} IS NULL THEN 'pending' WHEN probability IS NULL THEN 'unscored'
         ELSE if((probability >= 0.5) = ({0} >= 15), 't', 'f') || if(probability >= 0.5, 'p', 'n') END"""

STREAM_FORECAST_SETTLEMENT = f"""
    SELECT f.site_id, target_date, horizon_days, forecast_id, probability, g.ap AS observed_ap, source_fetch_id,
           {_OUTCOME_TEMPLATE.format("g.ap")} AS verdict, {_OUTCOME_TEMPLATE.format("s.ap")} AS initial_verdict
    FROM {sql.CURRENT_FORECASTS} f
    LEFT JOIN ({STREAM_NOWCAST_UPSERT}) g ON g.site_id = f.site_id AND g.obs_date = target_date
    LEFT JOIN {sql.STORED_INDEX} s ON s.site_id = f.site_id AND s.obs_date = target_date"""
