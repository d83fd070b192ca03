"""DuckDB SQL equivalents of the final output of the ``daily_tables`` streaming jobs."""

from daycast.plans import shared_sql as sql


def _build_upsert_with_source_sql(
    target_sql: str, updates_sql: str, columns: str
) -> str:
    target_with_fetch_id_sql = f"(SELECT *, NULL::BIGINT AS fetch_id FROM {target_sql})"
    return f"SELECT * FROM {sql.upsert(target_with_fetch_id_sql, updates_sql, f'{columns}, fetch_id AS source_fetch_id')}"


STREAM_NOWCAST_UPSERT = _build_upsert_with_source_sql(
    sql.STORED_INDEX,
    sql.latest_per_key(sql.NOWCAST_DAYS, "site_id, obs_date"),
    sql.INDEX_COLUMNS,
)

STREAM_WEATHER_UPSERT = _build_upsert_with_source_sql(
    sql.STORED_WEATHER, sql.WEATHER_DAYS, sql.WEATHER_COLUMNS
)

STREAM_FEATURE_REFRESH = f"SELECT * FROM {sql.SOLAR_FEATURE_TABLE}"
