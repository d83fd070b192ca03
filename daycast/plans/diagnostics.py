"""Diagnostic jobs that inspect trained models and evaluate their training recipe over time."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    struct,
    trunc,
    unix_date,
    when,
)

from daycast.domain import DATE, FETCH_ORDER, HORIZON, SITE_DAY
from daycast.features.geomagnetic import AP_LEADS, LABELS, SITE_SERIES, with_labels
from daycast.models.scoring import (
    staged_counts,
    staged_log_loss,
    with_all_model_probabilities,
    with_probability,
)
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.models.training import fit_models
from daycast.operators.drift import compute_psi
from daycast.operators.keyed import get_latest_per_key
from daycast.operators.metrics import CONFUSION_COLUMNS, evaluate, evaluate_counts
from daycast.operators.splits import CLASS_COUNTS, class_count_aggregates, is_train
from daycast.recipes import STORM, label_for_horizon
from daycast.session import materialize
from daycast.sources.index_text import index_records
from daycast.steps.modelling import (
    TOP_FEATURES,
    compute_holdout_metrics,
    load_models,
    get_trees_by_horizon,
)
from daycast.workspace import Workspace

_IMPORTANCE_SCHEMA = pa.schema(
    {
        HORIZON: pa.int32(),
        "rank": pa.int32(),
        "feature": pa.string(),
        "gain": pa.float64(),
        "splits": pa.int32(),
    }
)
_FOLDS_SCHEMA = pa.schema(
    {"fold": pa.int32(), **dict.fromkeys(CLASS_COUNTS, pa.int64())}
)


def score_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Score every stored day for all five horizons, and write the scores and labels as a dataset.

    The result is a hindcast: only rows whose ``subset`` is 'test' are out of sample. Trains the models first if
    none exist.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    models = get_trees_by_horizon(load_models(workspace, STORM, model_version))
    scored_df = with_all_model_probabilities(
        STORM.rows(workspace.store, workspace.read), models, HORIZON
    )
    history_df = scored_df.select(
        *SITE_DAY, HORIZON, "subset", label_for_horizon().alias("label"), "probability"
    )
    return workspace.store.dataset("score_history").write(history_df)


def feature_importance_top20(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_version: int | str | None = None,
) -> DataFrame:
    """Return the top 20 features per horizon by mean gain per split, excluding unused features.

    Returns one row per horizon and ``rank``, with the number of ``splits`` that use the feature. Gain does not
    show the direction of an effect, so ``storm_mean`` and ``quiet_mean`` give the feature's mean over stored rows
    with a positive and a negative label, respectively. Trains the models first if none exist.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    models = load_models(workspace, STORM, model_version)
    ranked_features = [
        {HORIZON: horizon, "rank": rank, **feature}
        for horizon, saved_model in models.items()
        for rank, feature in enumerate(
            saved_model.model.importance()[:TOP_FEATURES], start=1
        )
    ]
    top_df = spark.createDataFrame(
        pa.Table.from_pylist(ranked_features, _IMPORTANCE_SCHEMA)
    )
    means_df = _compute_means_by_label(
        STORM.labelled_rows(workspace.store, workspace.read)
    )
    return top_df.join(means_df, [HORIZON, "feature"], "left").select(
        *top_df.columns, "storm_mean", "quiet_mean"
    )


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the one-day model's log loss and test AUC per boosting round, to help tune the number of trees.

    Train and test loss both use the training class weights, so the two curves are comparable.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    df = materialize(STORM.rows(workspace.store, workspace.read))
    [model] = fit_models(
        df.filter(is_train()), STORM.features, [LABELS[1]], SITE_DAY, settings
    )
    examples_df = _select_next_day_cases(df)
    class_counts = examples_df.agg(*class_count_aggregates("outcome")).first()
    positive_weight = class_counts.train_neg / max(class_counts.train_pos, 1)
    train_df = examples_df.filter(is_train())
    test_df = examples_df.filter(~is_train())
    curve_df = spark.range(1, settings.trees + 1).select(
        col("id").cast("int").alias("tree_count"),
        lit(class_counts.train_pos + class_counts.train_neg)
        .cast("bigint")
        .alias("train_rows"),
        lit(class_counts.test_pos + class_counts.test_neg)
        .cast("bigint")
        .alias("test_rows"),
    )
    for metric_df in (
        staged_log_loss(train_df, model, positive_weight).withColumnRenamed(
            "log_loss", "train_log_loss"
        ),
        staged_log_loss(test_df, model, positive_weight).withColumnRenamed(
            "log_loss", "test_log_loss"
        ),
        evaluate_counts(staged_counts(test_df, model), ["tree_count"]).selectExpr(
            "tree_count", "roc_auc AS test_auc"
        ),
    ):
        curve_df = curve_df.join(metric_df, "tree_count", "left")
    return curve_df


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest the one-day model on each quarter, retraining on the data available before that quarter.

    A row becomes available for training once its label is known, on the date of the site's next row. Quarters
    whose training data lacks either class are skipped.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    with_folds_df = STORM.labelled_rows(workspace.store, workspace.read).withColumns(
        {
            "fold": _quarter_start(col(DATE)),
            "known_in": _quarter_start(lead(DATE).over(SITE_SERIES.in_order)),
        }
    )
    df = materialize(_select_next_day_cases(with_folds_df))
    folds = _get_trainable_folds(df)
    # Null out labels not yet known at the start of each fold. This also excludes those rows from its bin boundaries.
    fold_labels = {
        f"past_{i}": when(col("known_in") < fold["fold"], col("outcome"))
        for i, fold in enumerate(folds)
    }
    train_df = df.withColumns(fold_labels)
    label_batches = (
        [list(fold_labels)] if settings.max_rows else [[name] for name in fold_labels]
    )
    fitted = (
        model
        for labels in label_batches
        for model in fit_models(train_df, STORM.features, labels, SITE_DAY, settings)
    )
    models = {fold["fold"]: model for fold, model in zip(folds, fitted)}
    scored_df = with_probability(
        df.filter(col("fold").isin(list(models))), models, "fold"
    )
    metrics = compute_holdout_metrics(
        spark.createDataFrame(pa.Table.from_pylist(folds, _FOLDS_SCHEMA)),
        scored_df,
        "fold",
    )
    return metrics.select(
        date_from_unix_date("fold").alias("quarter_start"),
        *CLASS_COUNTS,
        *CONFUSION_COLUMNS,
        "roc_auc",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure drift in each of the 27 model features since the training period, to help decide when to retrain.

    Returns one row per ``feature``, comparing the holdout set (the latest 20% of rows) with the training set. By
    convention, a ``psi`` below 0.1 is stable and one above 0.25 indicates significant drift.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return compute_psi(
        STORM.rows(workspace.store, workspace.read), STORM.features, is_train()
    )


def solar_activity_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sunspot number and solar radio flux as univariate predictors of storms one to five days ahead.

    These indicators are in the index archive but are not model features. Returns the ROC AUC per ``indicator`` and
    horizon, with same-day ap as a baseline; an indicator near 0.5 is not worth adding. All four are evaluated on the
    same rows, excluding days where any indicator or the future ap is marked as missing.
    """
    indicators = ["sn", "f107_obs", "f107_adj", "ap"]
    records_df = index_records(Workspace(spark, data_dir).index_feed("archive"))
    daily_df = with_labels(
        get_latest_per_key(records_df, SITE_DAY, [*FETCH_ORDER, "line_no"])
    ).filter(least(*indicators) >= 0)
    outcomes = (
        when(col(AP_LEADS[horizon]) >= 0, col(label))
        for horizon, label in LABELS.items()
    )
    outcome_by_horizon = explode(
        map_from_arrays(lit(list(LABELS)), array(*outcomes))
    ).alias(HORIZON, "outcome")
    labelled_df = daily_df.select(*indicators, outcome_by_horizon).dropna()
    examples_df = labelled_df.unpivot(
        [HORIZON, "outcome"], None, "indicator", "probability"
    )
    return evaluate(examples_df, ["indicator", HORIZON]).select(
        "indicator", HORIZON, "positives", "negatives", "roc_auc"
    )


def _compute_means_by_label(df: DataFrame) -> DataFrame:
    """Compute feature means per horizon and class, pre-aggregating by label combination to keep the unpivot small."""

    def build_mean_expr(label: str, outcome: int) -> str:
        filter_clause = f"FILTER (WHERE {label} = {outcome})"
        return f"try_divide(sum(value.total) {filter_clause}, sum(value.days) {filter_clause})"

    horizon_exprs = (
        f"struct({horizon} AS {HORIZON}, {build_mean_expr(label, 1)} AS storm_mean, {build_mean_expr(label, 0)} AS quiet_mean)"
        for horizon, label in LABELS.items()
    )
    partial_aggs = (
        struct(F.sum(name).alias("total"), F.count(name).alias("days")).alias(name)
        for name in STORM.features
    )
    return (
        df.groupBy(*LABELS.values())
        .agg(*partial_aggs)
        .unpivot(list(LABELS.values()), list(STORM.features), "feature", "value")
        .groupBy("feature")
        .agg(array(*map(expr, horizon_exprs)).alias("means"))
        .select("feature", inline("means"))
    )


def _select_next_day_cases(df: DataFrame) -> DataFrame:
    return (
        df.withColumnRenamed(LABELS[1], "outcome")
        .drop(*LABELS.values())
        .filter("outcome IS NOT NULL")
    )


def _quarter_start(day: Column) -> Column:
    """Return the first day of the quarter as days since the Unix epoch."""
    return unix_date(trunc(day, "quarter"))


def _get_trainable_folds(df: DataFrame) -> list[dict[str, int]]:
    """Return the class counts of each quarterly fold whose training data contains both classes.

    Only one row per quarter is collected to the driver.
    """
    subsets_df = df.selectExpr(
        "stack(2, 'test', fold, 'train', known_in) AS (subset, quarter)", "outcome"
    )
    folds, train_counts = [], {"train_pos": 0, "train_neg": 0}
    for row in sorted(
        subsets_df.groupBy("quarter").agg(*class_count_aggregates("outcome")).collect()
    ):
        if all(train_counts.values()) and row.test_pos + row.test_neg:
            folds.append(
                {
                    "fold": row.quarter,
                    **train_counts,
                    "test_pos": row.test_pos,
                    "test_neg": row.test_neg,
                }
            )
        train_counts = {name: count + row[name] for name, count in train_counts.items()}
    return folds
