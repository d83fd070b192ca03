"""Feature store table and view definitions: keys, column descriptions and data quality rules."""

from dataclasses import replace

from daycast.domain import (
    AP_SLOTS,
    DATE,
    FORECAST_KEY,
    HORIZON,
    INDEX_VALUES,
    KP_SLOTS,
    PROBE,
    PROBE_DAY,
    SITE,
    SITE_DAY,
    TARGET_DATE,
    WEATHER_VALUES,
)
from daycast.features.geomagnetic import KP_LAGS
from daycast.features.solar import SOLAR_FEATURES, SOLAR_LAGS, SOLAR_MODEL_FEATURES
from daycast.models.per_series import TEST_CASES
from daycast.models.trees import BoostedTrees
from daycast.operators.quality import between, exists, not_null
from daycast.store.specs import Field, TableSpec
from daycast.store.views import FeatureView, Join

SITE_FIELD = Field(SITE, "bigint", "Site that the row belongs to")
PROBE_FIELD = Field(PROBE, "bigint", "Probe that measured the solar wind")
DATE_FIELD = Field(DATE, "date", "UTC day of the observations")
TARGET_DATE_FIELD = Field(TARGET_DATE, "date", "UTC day that the forecast is for")
HORIZON_FIELD = Field(HORIZON, "int", "Days from the scored day to the forecast day")
FETCH_FIELDS = (
    Field("fetched_at", "timestamp_ntz", "When the row's source was fetched, in UTC"),
    Field("fetch_id", "bigint", "Fetch that the row came from"),
)
SPEED_FIELD = Field("vsw", "float", "Solar wind speed in km/s")
BZ_FIELD = Field(
    "bz",
    "float",
    "North-south component of the magnetic field in nT; negative is southward",
)
DENSITY_FIELD = Field("density", "float", "Protons per cubic centimetre")
PRESSURE_FIELD = Field("pressure", "float", "Dynamic pressure of the solar wind in nPa")
CONFUSION_FIELDS = (
    Field("tp", "bigint", "Storms that were predicted"),
    Field("fp", "bigint", "Quiet days that were predicted as storms"),
    Field("fn", "bigint", "Storms that were missed"),
    Field("tn", "bigint", "Quiet days that were predicted as quiet"),
)

# Physically plausible ranges for solar wind measurements.
SPEED_RULE = between("vsw", 200, 2000)
BZ_RULE = between("bz", -100, 100)
DENSITY_RULE = between("density", 0.01, 500)
PRESSURE_RULE = between("pressure", 0, 100)


def with_fetch_ordering(spec: TableSpec, name: str) -> TableSpec:
    """Copy a table spec, adding fetch precedence columns so late-arriving data cannot overwrite newer rows."""
    precedence = tuple(field.name for field in FETCH_FIELDS)
    return replace(
        spec, name=name, fields=(*spec.fields, *FETCH_FIELDS), precedence=precedence
    )


def _slot_fields(names: tuple[str, ...], index_name: str) -> list[Field]:
    return [
        Field(name, "float", f"{index_name} from {3 * i:02} to {3 * i + 3:02} UTC")
        for i, name in enumerate(names)
    ]


GEOMAGNETIC = TableSpec(
    name="geomagnetic_daily",
    description="Geomagnetic indices per site and day",
    keys=SITE_DAY,
    event_time=DATE,
    fields=(
        SITE_FIELD,
        DATE_FIELD,
        *_slot_fields(KP_SLOTS, "Quasi-logarithmic Kp index"),
        *_slot_fields(AP_SLOTS, "Linear ap index"),
        Field("ap", "float", "Linear ap index of the whole day"),
    ),
    rules=(
        *(between(name, 0, 9) for name in KP_SLOTS),
        *(between(name, 0, 400) for name in (*AP_SLOTS, "ap")),
    ),
)

ACCEPTED = replace(
    GEOMAGNETIC,
    name="geomagnetic_accepted",
    description="Geomagnetic days that passed the load gate",
)

KP_SUMMARIES = TableSpec(
    name="geomagnetic_features",
    description="Daily summaries of the Kp index and their lags",
    keys=SITE_DAY,
    event_time=DATE,
    fields=(
        SITE_FIELD,
        DATE_FIELD,
        Field("kp_mean", "float", "Mean of the day's present Kp slots"),
        Field("kp_max", "float", "Greatest of the day's present Kp slots"),
        *(
            Field(name, "float", f"{column} {offset} row(s) earlier")
            for name, (column, offset) in KP_LAGS.items()
        ),
    ),
)

RUN_LEDGER = TableSpec(
    name="nowcast_ledger",
    description="What each nowcast file changed in the geomagnetic table",
    keys=("fetch_id",),
    fields=(
        Field("fetch_id", "bigint", "The file that the run loaded"),
        SITE_FIELD,
        Field("latest_date", "date", "The file's latest complete day"),
        Field("inserted", "int", "Days that were new"),
        Field("updated", "int", "Days that were there with other values"),
        Field("unchanged", "int", "Days that were there with the same values"),
    ),
)

WEATHER = TableSpec(
    name="weather_daily",
    description="Weather that decides whether the night sky can be seen, per site and day",
    keys=SITE_DAY,
    event_time=DATE,
    fields=(
        SITE_FIELD,
        DATE_FIELD,
        Field(
            "cloud_cover_mean", "float", "Mean share of the sky under cloud, in percent"
        ),
        Field("precipitation_sum", "float", "Rain and snow in mm"),
        Field("sunshine_duration", "float", "Seconds of sunshine"),
    ),
    rules=(
        between("cloud_cover_mean", 0, 100),
        between("precipitation_sum", 0),
        between("sunshine_duration", 0),
    ),
)

SOLAR = TableSpec(
    name="solar_features",
    description="Daily solar wind means with their lags and rolling statistics; complete days only",
    keys=PROBE_DAY,
    event_time=DATE,
    fields=(
        PROBE_FIELD,
        DATE_FIELD,
        SPEED_FIELD,
        BZ_FIELD,
        DENSITY_FIELD,
        PRESSURE_FIELD,
        *(
            Field(name, "float", f"{column} {days} day(s) earlier")
            for name, (column, days) in SOLAR_LAGS.items()
        ),
        Field("bz_3d_mean", "float", "Mean bz of the three days ending on this one"),
        Field("bz_7d_min", "float", "Lowest bz of the seven days ending on this one"),
        Field(
            "vsw_3d_mean", "float", "Mean speed of the three days ending on this one"
        ),
        Field(
            "pressure_3d_max",
            "float",
            "Highest pressure of the three days ending on this one",
        ),
        Field("vbz", "float", "Speed times bz"),
        Field(
            "vbz_neg",
            "float",
            "Speed times bz where the field points south, otherwise 0",
        ),
    ),
    rules=(
        *(exists(name) for name in (DATE, *SOLAR_FEATURES)),
        not_null(DATE),
        SPEED_RULE,
        BZ_RULE,
        DENSITY_RULE,
        PRESSURE_RULE,
    ),
)

# The three solar products have different values, so each has its own table and each view specifies its source.
SOLAR_ARCHIVE = replace(SOLAR, name="solar_archive_features")
SOLAR_NOWCAST = with_fetch_ordering(SOLAR, "solar_nowcast_features")

_FORECAST_KEY_FIELDS = (SITE_FIELD, TARGET_DATE_FIELD, HORIZON_FIELD)
_PREDICTION_FIELDS = (
    Field("probability", "double", "Probability that ap reaches the storm threshold"),
    Field("ap_threshold", "int", "Value of ap from which a day counts as a storm"),
    Field("prediction", "int", "1 if a storm is predicted, otherwise 0"),
)

_MODEL_VERSION = Field(
    "model_version", "int", "Version of the model that made the forecast"
)

DELIVERED_FORECASTS = TableSpec(
    name="delivered_forecasts",
    description="The latest delivered forecast per site, day and horizon",
    keys=FORECAST_KEY,
    event_time=TARGET_DATE,
    fields=(
        *_FORECAST_KEY_FIELDS,
        Field(
            "forecast_id",
            "bigint",
            "Number of the delivery; within a site, later ones are greater",
        ),
        _MODEL_VERSION,
        *_PREDICTION_FIELDS,
    ),
    precedence=("forecast_id",),
)


def build_predictions_spec(model_family: str) -> TableSpec:
    """Build a model family's predictions table spec. Separate tables keep families from overwriting each other."""
    return TableSpec(
        name=f"{model_family}_predictions",
        description="The current storm forecast per site, day and horizon",
        keys=FORECAST_KEY,
        event_time=TARGET_DATE,
        fields=(
            *_FORECAST_KEY_FIELDS,
            *_PREDICTION_FIELDS,
            Field("model_name", "string", "Model that made the forecast"),
            _MODEL_VERSION,
            Field("issued_at", "timestamp_ntz", "When the forecast was made, in UTC"),
            Field(
                "view_version",
                "int",
                "Version of the feature view that the model was trained on",
            ),
            Field("feature_count", "int", "Number of the model's inputs"),
            Field("missing_features", "int", "How many of those the scored day lacked"),
        ),
    )


SITE_MODELS = TableSpec(
    name="site_models",
    description="Classifiers that were fitted on a single site's history",
    keys=(SITE, HORIZON),
    fields=(
        SITE_FIELD,
        HORIZON_FIELD,
        Field("model", BoostedTrees.SCHEMA, "Features, bin bounds and trees"),
        Field("test_cases", TEST_CASES, "Scores of the held-out days"),
    ),
)

SITE_MODEL_METRICS = TableSpec(
    name="site_model_metrics",
    description="Class sizes and held-out quality of each site's own classifiers",
    keys=(SITE, HORIZON),
    fields=(
        SITE_FIELD,
        HORIZON_FIELD,
        Field("train_pos", "bigint", "Storm labels among the training days"),
        Field("train_neg", "bigint", "Quiet labels among the training days"),
        Field("test_pos", "bigint", "Storm labels among the held-out days"),
        Field("test_neg", "bigint", "Quiet labels among the held-out days"),
        Field(
            "trained",
            "boolean",
            "Whether there was a model to fit, which takes both classes",
        ),
        *CONFUSION_FIELDS,
        Field("roc_auc", "double", "Area under the ROC curve of the held-out days"),
    ),
)

WEATHER_VIEW = FeatureView(
    name="storm_features",
    version=1,
    description="Geomagnetic indices with the weather of the same site and day",
    table=GEOMAGNETIC.name,
    keys=SITE_DAY,
    columns=INDEX_VALUES,
    label="ap",
    joins=(Join(WEATHER.name, SITE_DAY, WEATHER_VALUES),),
)


def _build_solar_view(
    name: str, solar_spec: TableSpec, *extra_columns: str
) -> FeatureView:
    solar_join = Join(
        solar_spec.name, PROBE_DAY, (*SOLAR_MODEL_FEATURES, *extra_columns)
    )
    joins = (*WEATHER_VIEW.joins, Join("sites", (SITE,), (PROBE,)), solar_join)
    description = f"Geomagnetic indices and weather with the solar wind at the site's probe, from {solar_spec.name}"
    return replace(
        WEATHER_VIEW, name=name, version=2, description=description, joins=joins
    )


SOLAR_VIEW = _build_solar_view(WEATHER_VIEW.name, SOLAR)
ARCHIVE_SOLAR_VIEW = _build_solar_view("storm_archive_features", SOLAR_ARCHIVE)
LIVE_SOLAR_VIEW = _build_solar_view("storm_live_features", SOLAR_NOWCAST, "fetch_id")
