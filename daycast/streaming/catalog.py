"""Specifications for the state tables and derived tables maintained by the streaming jobs."""

from dataclasses import replace

from daycast.catalog import (
    BZ_FIELD,
    CONFUSION_FIELDS,
    DATE_FIELD,
    DELIVERED_FORECASTS,
    DENSITY_FIELD,
    FETCH_FIELDS,
    GEOMAGNETIC,
    HORIZON_FIELD,
    PRESSURE_FIELD,
    PROBE_FIELD,
    SITE_FIELD,
    SOLAR,
    SPEED_FIELD,
    TARGET_DATE_FIELD,
    WEATHER,
    with_fetch_ordering,
    build_predictions_spec,
)
from daycast.domain import (
    DATE,
    FETCH_ORDER,
    HORIZON,
    PLASMA_VALUES,
    PROBE,
    PROBE_DAY,
    READING_KEY,
    SITE,
    TARGET_DATE,
)
from daycast.store.specs import Field, TableSpec

_TIME = Field("time_tag", "timestamp_ntz", "When the reading was taken, in UTC")
_FEED = Field("feed", "string", "'plasma' or 'mag'")
_READING_ID = Field(
    "reading_id",
    "bigint",
    "Number of the reading in its feed; a correction has a greater one",
)
_READING_COUNT = Field("reading_count", "bigint", "Number of distinct readings")
_RECEIVED_DATE = Field("received_date", "date", "UTC day on which the reading arrived")
_SOLAR_FIELDS = (SPEED_FIELD, BZ_FIELD, DENSITY_FIELD, PRESSURE_FIELD)


def _build_last_known_fields(name: str) -> tuple[Field, Field]:
    return (
        Field(name, "float", f"The latest measured {name}"),
        Field(f"{name}_at", "timestamp_ntz", f"When that {name} was measured"),
    )


SOLAR_DAYS = TableSpec(
    name="streamed_solar_daily",
    description="Every daily solar wind row received, also those whose features cannot be derived yet",
    keys=PROBE_DAY,
    event_time=DATE,
    fields=(PROBE_FIELD, DATE_FIELD, *_SOLAR_FIELDS),
)

STREAMED_SOLAR = replace(SOLAR, name="streamed_solar_features")

SEEN_READINGS = TableSpec(
    name="seen_readings",
    description="The timed readings of both feeds, kept for partners that arrive later",
    keys=(*READING_KEY, "feed", "reading_id"),
    event_time="time_tag",
    fields=(
        PROBE_FIELD,
        _TIME,
        _FEED,
        _READING_ID,
        SPEED_FIELD,
        DENSITY_FIELD,
        BZ_FIELD,
    ),
)

READING_PAIRS = TableSpec(
    name="reading_pairs",
    description="Plasma and magnetic readings that a probe took at the same instant",
    keys=("plasma_id", "mag_id", "time_tag"),
    event_time="time_tag",
    fields=(
        Field("plasma_id", "bigint", "The plasma reading"),
        Field("mag_id", "bigint", "The magnetic reading"),
        PROBE_FIELD,
        _TIME,
        *_SOLAR_FIELDS,
    ),
)

CURRENT_PLASMA = TableSpec(
    name="current_plasma",
    description="The plasma readings after all corrections",
    keys=READING_KEY,
    event_time="time_tag",
    precedence=("reading_id",),
    fields=(PROBE_FIELD, _TIME, _READING_ID, SPEED_FIELD, DENSITY_FIELD),
)

PLASMA_DAYS = TableSpec(
    name="plasma_daily_means",
    description="Means of the current plasma readings per probe and day",
    keys=PROBE_DAY,
    event_time=DATE,
    fields=(
        PROBE_FIELD,
        DATE_FIELD,
        _READING_COUNT,
        SPEED_FIELD,
        DENSITY_FIELD,
        PRESSURE_FIELD,
    ),
)

LAST_KNOWN_PLASMA = TableSpec(
    name="last_known_plasma",
    description="Each probe's latest measured plasma values",
    keys=(PROBE,),
    fields=(
        PROBE_FIELD,
        Field(
            "last_time",
            "timestamp_ntz",
            "Time of the latest reading, with or without values",
        ),
        *(field for name in PLASMA_VALUES for field in _build_last_known_fields(name)),
    ),
)

RECEIVED_PLASMA = TableSpec(
    name="received_plasma",
    description="Every plasma reading once, by its day of arrival",
    keys=("reading_id", "received_date"),
    event_time="received_date",
    fields=(
        _READING_ID,
        _RECEIVED_DATE,
        PROBE_FIELD,
        _TIME,
        SPEED_FIELD,
        DENSITY_FIELD,
    ),
)

PLASMA_FAULTS = TableSpec(
    name="plasma_faults",
    description="Faulty plasma readings per probe and day of arrival",
    keys=(PROBE, "received_date"),
    event_time="received_date",
    fields=(
        PROBE_FIELD,
        _RECEIVED_DATE,
        _READING_COUNT,
        Field("null_times", "bigint", "Readings without a time"),
        Field("missing_values", "bigint", "Readings without a speed or a density"),
        Field("bad_speed", "bigint", "Readings with a speed outside its range"),
        Field("bad_density", "bigint", "Readings with a density outside its range"),
        Field(
            "success",
            "boolean",
            "Whether no rule was broken; missing values break none",
        ),
    ),
)

RECEIVED_FORECASTS = replace(DELIVERED_FORECASTS, name="received_forecasts")

HINDCAST_COUNTS = TableSpec(
    name="hindcast_counts",
    description="How the forecasts for each day and horizon turned out, over all sites",
    keys=(TARGET_DATE, HORIZON),
    event_time=TARGET_DATE,
    fields=(
        TARGET_DATE_FIELD,
        HORIZON_FIELD,
        *CONFUSION_FIELDS,
        Field(
            "unscored",
            "bigint",
            "Forecasts without a probability or without an observation",
        ),
    ),
)

STREAMED_PREDICTIONS = with_fetch_ordering(
    build_predictions_spec("storm"), "streamed_predictions"
)

SETTLEMENT_OBSERVATIONS = with_fetch_ordering(GEOMAGNETIC, "settling_geomagnetic_daily")
OPEN_FORECASTS = replace(DELIVERED_FORECASTS, name="forecasts_to_settle")

SETTLED_FORECASTS = replace(
    DELIVERED_FORECASTS,
    name="settled_forecasts",
    description="Every current forecast with its latest observation and the verdict on it",
    precedence=(),
    fields=(
        SITE_FIELD,
        TARGET_DATE_FIELD,
        HORIZON_FIELD,
        *(
            field
            for field in DELIVERED_FORECASTS.fields
            if field.name in ("forecast_id", "probability")
        ),
        Field("observed_ap", "float", "The day's ap as last revised"),
        Field("source_fetch_id", "bigint", "Nowcast that the observation came from"),
        Field("verdict", "string", "'pending', 'unscored', 'tp', 'fp', 'fn' or 'tn'"),
        Field(
            "initial_verdict",
            "string",
            "The verdict by the stored days before any nowcast",
        ),
    ),
)

_OUTCOME_FIELDS = (
    *CONFUSION_FIELDS,
    Field("pending", "bigint", "Forecasts that wait for their observation"),
    Field("unscored", "bigint", "Observed forecasts without a probability"),
)
OUTCOME_COLUMNS = tuple(field.name for field in _OUTCOME_FIELDS)
OUTCOME_COUNTS = replace(
    HINDCAST_COUNTS,
    name="verdict_counts",
    fields=(TARGET_DATE_FIELD, HORIZON_FIELD, *_OUTCOME_FIELDS),
)

DASHBOARD_WEATHER = with_fetch_ordering(WEATHER, "dashboard_weather")

DASHBOARD_FORECASTS = replace(
    DELIVERED_FORECASTS,
    name="dashboard_forecasts",
    description="Each site's current forecast for its last target date at every horizon",
    keys=(SITE, HORIZON),
    event_time=None,
    precedence=(TARGET_DATE, "forecast_id"),
)

DASHBOARD_NOWCASTS = TableSpec(
    name="dashboard_nowcasts",
    description="What each site's newest nowcast holds",
    keys=(SITE,),
    precedence=FETCH_ORDER,
    fields=(
        SITE_FIELD,
        *FETCH_FIELDS,
        Field(
            "recent_days",
            f"array<struct<{DATE}: date, values: array<float>>>",
            "Its complete recent days",
        ),
    ),
)
