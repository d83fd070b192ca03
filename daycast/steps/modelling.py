"""Train and register models from recipes, and generate forecasts with registered models."""

import datetime
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from daycast.catalog import SITE_MODELS
from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    HORIZON,
    HORIZONS,
    SITE,
    SITE_DAY,
    TARGET_DATE,
)
from daycast.features.forecasts import with_prediction
from daycast.features.geomagnetic import LABELS, MAX_LAG, with_index_features
from daycast.functions.values import count_true
from daycast.models.scoring import with_all_model_probabilities
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.models.training import fit_models
from daycast.models.trees import BoostedTrees
from daycast.operators.keyed import get_top_n_per_key
from daycast.operators.metrics import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    evaluate,
    with_classification_metrics,
)
from daycast.operators.splits import CLASS_COUNTS, is_train, validate_split
from daycast.recipes import Recipe, count_labels, label_for_horizon
from daycast.session import materialize, run_concurrently
from daycast.store import FeatureStore
from daycast.store.datasets import Dataset
from daycast.store.registry import (
    ModelRegistry,
    RegisteredModel,
    format_model_name,
    build_model_schema,
)
from daycast.store.views import FeatureView, TableReader
from daycast.workspace import Workspace

ModelFamily = Mapping[int, RegisteredModel]

PREVIEW_ROWS = 5
TOP_FEATURES = 20


def get_training_set(recipe: Recipe, store: FeatureStore) -> Dataset:
    """Return the dataset of a recipe's train and test rows, with one version per run."""
    return store.dataset(_training_set_name(recipe))


def write_training_set(
    recipe: Recipe, store: FeatureStore, table_reader: TableReader
) -> Dataset:
    """Write a new version of a recipe's training set, validate the split, and record its shape and a preview."""
    name = _training_set_name(recipe)
    dataset = get_training_set(recipe, store)
    df = dataset.write(
        recipe.rows(store, table_reader),
        view=recipe.view.name,
        view_version=recipe.view.version,
    )
    split_stats, preview = run_concurrently(
        store.spark, lambda: validate_split(df, DATE), lambda: _get_earliest_rows(df)
    )
    store.note(
        name,
        version=len(dataset.history),
        columns=len(df.columns),
        **split_stats,
        first_rows=preview,
    )
    return dataset


def train(
    workspace: Workspace,
    recipe: Recipe,
    settings: BoostSettings = DEFAULT_SETTINGS,
    training_set_version: int | None = None,
    **details: object,
) -> DataFrame:
    """Fit a recipe's models, register them with their metadata as one version, and return their metrics.

    Uses the stored ``training_set_version`` if given; otherwise builds a new training set from the current tables.
    """
    store = workspace.model_store()
    version = training_set_version or len(
        write_training_set(recipe, store, workspace.read).history
    )
    details["training_set_version"] = version
    metrics, models = fit_model_family(
        recipe, get_training_set(recipe, store).read(version), settings, **details
    )
    ModelRegistry(store).register(*models.values())
    return metrics


def fit_model_family(
    recipe: Recipe, df: DataFrame, settings: BoostSettings, **details: object
) -> tuple[DataFrame, ModelFamily]:
    """Fit models on the 'train' split and return their 'test' metrics and the models, ready for registration."""
    fitted_models = fit_models(
        df.filter(is_train()),
        recipe.features,
        list(LABELS.values()),
        SITE_DAY,
        settings,
    )
    models = dict(zip(HORIZONS, fitted_models))
    test_df = df.filter("subset = 'test'")
    metrics = materialize(
        compute_holdout_metrics(
            count_labels(df), score_labelled_rows(test_df, models), HORIZON
        )
    )
    details |= {
        "ap_threshold": AP_THRESHOLD,
        "view": {"name": recipe.view.name, "version": recipe.view.version},
        "cutoff_date": test_df.agg(F.min(DATE).cast("string")).first()[0],
        "settings": asdict(settings),
        "schema": build_model_schema(df.select(*recipe.features).schema),
    }
    return metrics, {
        row[HORIZON]: _build_registered_model(
            recipe, models[row[HORIZON]], row, details
        )
        for row in metrics.collect()
    }


def score_labelled_rows(df: DataFrame, models: Mapping[int, BoostedTrees]) -> DataFrame:
    """Return the ``probability`` and ``outcome`` for each input row and horizon with a non-null label."""
    scored_df = with_all_model_probabilities(df, models, HORIZON)
    return scored_df.withColumn("outcome", label_for_horizon()).filter(
        "outcome IS NOT NULL"
    )


def get_trees_by_horizon(models: ModelFamily) -> dict[int, BoostedTrees]:
    """Return the underlying tree models by horizon, without registry metadata."""
    return {horizon: registered.model for horizon, registered in models.items()}


def value_for_horizon(values: Mapping[int, object]) -> Column:
    """Return an expression that selects the literal or column for each row's horizon."""
    return coalesce(
        *(when(col(HORIZON) == horizon, value) for horizon, value in values.items())
    )


def compute_holdout_metrics(
    counts: DataFrame, scored_df: DataFrame, key: str
) -> DataFrame:
    """Join class counts with test metrics on ``key``, keeping keys that have no scored test rows."""
    metrics_df = counts.join(evaluate(scored_df, [key]), key, "left").fillna(
        0, list(CONFUSION_COLUMNS)
    )
    return with_classification_metrics(metrics_df).select(
        key, *CLASS_COUNTS, *CONFUSION_COLUMNS, *METRIC_COLUMNS, "roc_auc"
    )


def load_models(
    workspace: Workspace,
    recipe: Recipe,
    version: int | str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
    training_set_version: int | None = None,
) -> ModelFamily:
    """Load a recipe's per-horizon models by version or alias (default: latest), training them if none exist."""
    registry = ModelRegistry(workspace.model_store())
    if not registry.latest_version(recipe.name):
        train(workspace, recipe, settings, training_set_version)
    return registry.load_family(recipe.name, version)


def load_feature_view(workspace: Workspace, models: ModelFamily) -> FeatureView:
    """Load the feature view that the models were trained on."""
    views = {
        (registered.details["view"]["name"], registered.details["view"]["version"])
        for registered in models.values()
    }
    if len(views) > 1:
        raise ValueError(
            f"Models that score together must share a view, but these were trained on {sorted(views)}"
        )
    return FeatureView.load(workspace.model_store(), *views.pop())


def load_site_models(store: FeatureStore, site_id: int) -> dict[int, BoostedTrees]:
    """Load site-specific models by horizon. Horizons with single-class training data have no model."""
    models_df = (
        store.read(SITE_MODELS.name)
        .filter(col(SITE) == site_id)
        .select(HORIZON, "model")
    )
    return {
        horizon: BoostedTrees.from_record(model.asDict())
        for horizon, model in models_df.collect()
    }


def score_horizons(days: DataFrame, models: ModelFamily) -> DataFrame:
    """Score each feature row once per horizon, adding the forecast and model metadata."""

    def build_metadata(registered: RegisteredModel) -> Column:
        return struct(
            lit(registered.name).alias("model_name"),
            lit(registered.version).alias("model_version"),
            lit(float(registered.threshold)).alias("threshold"),
            lit(registered.details["view"]["version"]).alias("view_version"),
            lit(len(registered.model.features)).alias("feature_count"),
            null_counts[registered.model.features].alias("missing_features"),
        )

    null_counts = {
        features: count_true(map(isnull, features))
        for features in {registered.model.features for registered in models.values()}
    }
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    scored_df = with_all_model_probabilities(
        days, get_trees_by_horizon(models), HORIZON
    ).select(
        "*",
        inline(
            array(
                value_for_horizon(
                    {
                        horizon: build_metadata(registered)
                        for horizon, registered in models.items()
                    }
                )
            )
        ),
        lit(now.isoformat()).cast("timestamp_ntz").alias("issued_at"),
        date_add(DATE, HORIZON).alias(TARGET_DATE),
    )
    return with_prediction(scored_df, col("threshold")).withColumnRenamed(
        DATE, "scored_date"
    )


def get_latest_day_features(days: DataFrame) -> DataFrame:
    """Return each site's latest geomagnetic day, with features derived from the preceding rows."""
    return get_top_n_per_key(
        with_index_features(get_top_n_per_key(days, [SITE], [DATE], MAX_LAG + 1)),
        [SITE],
        [DATE],
        1,
    )


def _training_set_name(recipe: Recipe) -> str:
    return f"{recipe.name}_training"


def _get_earliest_rows(df: DataFrame) -> list[dict]:
    """Collect the earliest rows. A key-only scan finds their sites first to minimize reads of other columns."""
    site_ids = [
        key[SITE] for key in df.select(*SITE_DAY).orderBy(DATE, SITE).take(PREVIEW_ROWS)
    ]
    return [
        row.asDict()
        for row in df.filter(col(SITE).isin(site_ids))
        .orderBy(DATE, SITE)
        .take(PREVIEW_ROWS)
    ]


def _build_registered_model(
    recipe: Recipe, model: BoostedTrees, metrics: Row, details: dict
) -> RegisteredModel:
    model_details = {
        "description": f"Probability that ap reaches {AP_THRESHOLD} in {metrics[HORIZON]} day(s)",
        "metrics": metrics.asDict()
        | {
            "train_pos_ratio": metrics.train_pos
            / max(metrics.train_pos + metrics.train_neg, 1)
        },
        "confusion_matrix": [[metrics.tn, metrics.fp], [metrics.fn, metrics.tp]],
        "top_features": model.importance()[:TOP_FEATURES],
    }
    return RegisteredModel(
        format_model_name(recipe.name, metrics[HORIZON]), model, model_details | details
    )
