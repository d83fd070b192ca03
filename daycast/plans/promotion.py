"""Jobs that tune decision thresholds and promote registered model versions to champion."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    when,
)

from daycast.domain import DATE, DECISION_THRESHOLD, HORIZON, SITE_DAY
from daycast.features.forecasts import with_prediction
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.operators.keyed import union_all
from daycast.operators.metrics import (
    confusion_aggregates,
    threshold_sweep,
    with_classification_metrics,
)
from daycast.operators.splits import (
    cutoff_date,
    is_train,
    split_by_cutoff,
    validate_split,
)
from daycast.plans.backfill import index_backfill, weather_backfill
from daycast.recipes import STORM, count_labels
from daycast.session import materialize
from daycast.steps.modelling import (
    ModelFamily,
    value_for_horizon,
    fit_model_family,
    compute_holdout_metrics,
    score_labelled_rows,
    load_models,
    train,
    get_training_set,
    get_trees_by_horizon,
    write_training_set,
)
from daycast.store.registry import ModelRegistry
from daycast.workspace import Workspace

TUNED_STORM = replace(STORM, name="storm_tuned")


def tune_model_thresholds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune each horizon's decision threshold on a validation set and register it with the model.

    The latest 20% of the training rows are held out for validation, and the threshold with the best F1 is selected.
    It defaults to 0.5 if the validation set has no storms. The models are registered as a separate family, so other
    jobs are unaffected. A report compares the tuned and default thresholds on the test set. Returns the validation
    and test rows, scored with the models and thresholds reloaded from the registry.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    registry = ModelRegistry(workspace.model_store())
    training_set = write_training_set(TUNED_STORM, registry.store, workspace.read)
    labelled_df = _with_validation_split(training_set.read())
    _, fitted_models = fit_model_family(
        TUNED_STORM,
        labelled_df,
        settings,
        training_set_version=len(training_set.history),
    )
    sweep = threshold_sweep(
        score_labelled_rows(
            labelled_df.filter("subset = 'validation'"),
            get_trees_by_horizon(fitted_models),
        ),
        [HORIZON],
    )
    best_thresholds = dict(
        sweep.filter("is_best AND tp > 0").select(HORIZON, "threshold").collect()
    )
    tuned_models = (
        replace(model, threshold=best_thresholds.get(horizon, DECISION_THRESHOLD))
        for horizon, model in fitted_models.items()
    )
    models = registry.load_family(TUNED_STORM.name, registry.register(*tuned_models))

    threshold = value_for_horizon(
        {horizon: model.threshold for horizon, model in models.items()}
    )
    scored_df = score_labelled_rows(
        labelled_df.filter(~is_train()), get_trees_by_horizon(models)
    ).withColumn("threshold", threshold)
    cases = materialize(
        scored_df.select(
            *SITE_DAY, HORIZON, "subset", "outcome", "probability", "threshold"
        )
    )
    comparison_thresholds = explode(
        array_distinct(array("threshold", lit(DECISION_THRESHOLD)))
    )
    grouped_cases = (
        cases.filter("subset = 'test'")
        .withColumn("threshold", comparison_thresholds)
        .groupBy(HORIZON, "threshold")
    )
    workspace.store.report(
        "threshold_comparison",
        with_classification_metrics(
            grouped_cases.agg(*confusion_aggregates(col("threshold")))
        ),
    )
    return (
        with_prediction(cases, col("threshold"))
        .drop("ap_threshold")
        .withColumnRenamed("outcome", "label")
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the weather and geomagnetic tables, retrain, and promote the better model per horizon to champion.

    The incumbents are the latest models not trained by this job. Incumbents and challengers are evaluated on the
    same holdout rows of the updated tables, unseen by both, and the challenger wins ties. Retraining is skipped if
    challengers already exist for the same inputs, so an interrupted run is safe to retry. Returns one row per
    horizon and role.
    """
    source_workspace = Workspace(spark, data_dir, store_dir)
    workspace = Workspace(spark, data_dir, source_workspace.store.root.path)
    source_models = load_models(source_workspace, STORM, settings=settings)
    registry = ModelRegistry(workspace.store)
    # Without an explicit store, work on a copy so that other jobs keep loading the models they expect.
    latest_models = registry.load_family(
        STORM.name,
        registry.latest_version(STORM.name)
        or registry.register(*source_models.values()),
    )
    incumbents = registry.load_family(
        STORM.name, latest_models[1].details.get("challenges", latest_models[1].version)
    )

    input_fingerprint = workspace.fingerprint()
    if latest_models[1].details.get("inputs") != input_fingerprint:
        # Backfill weather first: it starts from each site's earliest stored date, which the index backfill may change.
        weather_backfill(spark, data_dir, workspace.store.root.path)
        index_backfill(spark, data_dir, workspace.store.root.path)
        train(
            workspace,
            STORM,
            settings,
            challenges=incumbents[1].version,
            inputs=input_fingerprint,
        )
        labelled_df = get_training_set(STORM, workspace.store).read()
    else:
        labelled_df = STORM.labelled_rows(workspace.store, workspace.read)
    models_by_role = {
        "incumbent": incumbents,
        "challenger": registry.load_family(STORM.name),
    }

    cutoffs = (
        lit(models[1].details["cutoff_date"]).cast("date")
        for models in models_by_role.values()
    )
    holdout_df = materialize(
        labelled_df.filter(col(DATE) >= greatest(*cutoffs)).withColumn(
            "subset", lit("test")
        )
    )
    evaluation = workspace.store.report(
        "promotion",
        union_all(
            _evaluate_models(holdout_df, role, models)
            for role, models in models_by_role.items()
        ),
    )
    rank = row_number().over(
        Window.partitionBy(HORIZON).orderBy(desc("roc_auc"), desc("model_version"))
    )
    registry.assign(
        "champion", STORM.name, evaluation.withColumn("rank", rank).filter("rank = 1")
    )

    champion_versions = {
        horizon: model.version
        for horizon, model in registry.load_family(STORM.name, "champion").items()
    }
    return evaluation.withColumn(
        "is_champion", col("model_version") == value_for_horizon(champion_versions)
    ).drop("model_version")


def _with_validation_split(df: DataFrame) -> DataFrame:
    train_df = df.filter(is_train())
    validation_start = cutoff_date(train_df, DATE)
    validate_split(split_by_cutoff(train_df, DATE, validation_start), DATE)
    is_validation = is_train() & (col(DATE) >= validation_start)
    return df.withColumn(
        "subset", when(is_validation, "validation").otherwise(col("subset"))
    )


def _evaluate_models(
    holdout_df: DataFrame, role: str, models: ModelFamily
) -> DataFrame:
    def get_training_count(metric_name: str) -> Column:
        counts = {
            horizon: model.details["metrics"][metric_name]
            for horizon, model in models.items()
        }
        return value_for_horizon(counts).cast("long").alias(metric_name)

    return compute_holdout_metrics(
        count_labels(holdout_df),
        score_labelled_rows(holdout_df, get_trees_by_horizon(models)),
        HORIZON,
    ).select(
        HORIZON,
        lit(role).alias("role"),
        lit(models[1].version).alias("model_version"),
        lit(models[1].details["cutoff_date"]).cast("date").alias("cutoff_date"),
        get_training_count("train_pos"),
        get_training_count("train_neg"),
        "test_pos",
        "test_neg",
        "roc_auc",
    )
