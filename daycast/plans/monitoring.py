"""Monitoring jobs that evaluate delivered forecasts against observed outcomes.

Forecasts are deduplicated to the latest delivery per site, day and horizon. A *case* is such a forecast with a
non-null probability and an observed ap for its target date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    row_number,
    trunc,
    when,
)

from daycast.catalog import GEOMAGNETIC
from daycast.domain import (
    AP_THRESHOLD,
    DATE,
    FORECAST_KEY,
    HORIZON,
    SITE,
    SITE_DAY,
    TARGET_DATE,
)
from daycast.features.forecasts import (
    get_current_forecasts,
    get_verified_forecasts,
    with_outcome,
    with_prediction,
)
from daycast.features.geomagnetic import SITE_SERIES
from daycast.functions.display import risk_category
from daycast.functions.values import threshold_indicator
from daycast.operators import metrics
from daycast.operators.keyed import salted_join
from daycast.operators.pruning import Days
from daycast.recipes import STORM
from daycast.session import materialize
from daycast.store.registry import ModelRegistry
from daycast.workspace import Workspace


def hindcast_next_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Left join next-day forecasts to observations, leaving nulls where no observation exists yet.

    Returns one row per site and day: ``hit`` indicates whether the prediction was correct, and ``error`` is the
    probability minus the outcome.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    next_day_forecasts = get_current_forecasts(
        workspace.input("forecast_log").filter(col(HORIZON) == 1), [SITE, TARGET_DATE]
    )
    return with_outcome(
        with_prediction(next_day_forecasts), _read_observed_days(workspace)
    ).selectExpr(
        SITE,
        TARGET_DATE,
        "probability",
        "prediction",
        "observed_ap",
        "outcome",
        "prediction = outcome AS hit",
        "probability - outcome AS error",
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each horizon's cases by outcome and prediction.

    Returns four rows per horizon, including zero counts, to distinguish false alarms from missed storms.
    """
    counts = metrics.compute_confusion_counts(
        _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
    )
    return metrics.unpivot_confusion_counts(counts, [HORIZON])


def binary_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each horizon's accuracy, precision, recall and F1.

    A storm is the positive class, predicted when probability >= 0.5. Ratios with a zero denominator are 0.
    """
    return metrics.with_classification_metrics(
        metrics.compute_confusion_counts(
            _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
        )
    )


def class_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a classification report per horizon for storm and quiet days, with macro and weighted averages.

    Quiet days far outnumber storms, so accuracy alone would overstate performance. Returns five rows per horizon.
    """
    counts = metrics.compute_confusion_counts(
        _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
    )
    return metrics.class_report(counts, [HORIZON])


def roc_auc(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each horizon's exact ROC AUC.

    AUC is the fraction of (storm, quiet) day pairs in which the storm day scores higher, with ties counting as half.
    It is independent of the decision threshold and is null when only one class is present.
    """
    evaluation = metrics.evaluate(
        _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
    )
    return evaluation.select(HORIZON, "positives", "negatives", "roc_auc")


def roc_auc_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each horizon's ROC AUC to within 0.003 from quantile sketches, for frequent monitoring."""
    return metrics.compute_approx_auc(
        _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate each distinct probability as a decision threshold and flag the one with the best F1 per horizon.

    Returns one row per horizon and distinct probability. The best threshold can be registered with the
    model.
    """
    return metrics.threshold_sweep(
        _load_verified_cases(spark, data_dir, store_dir), [HORIZON]
    )


def risk_category_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the mean forecast probability with the observed storm rate per horizon and dashboard risk category.

    Class weights inflate the probabilities, so this shows how well each category is calibrated.
    """
    return (
        _load_verified_cases(spark, data_dir, store_dir)
        .groupBy(HORIZON, risk_category(col("probability")).alias("category"))
        .agg(
            count("*").alias("case_count"),
            F.sum("outcome").alias("positives"),
            avg("probability").alias("mean_probability"),
            avg("outcome").alias("observed_rate"),
        )
    )


def champion_selection(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare model versions on the cases they all forecast and assign the 'champion' alias to the best.

    Selects the highest ROC AUC per horizon, or the latest version if the AUC is tied or undefined. The log may
    reference unregistered versions; such champions are reported and cannot be loaded until they are registered.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    keys = [*FORECAST_KEY, "model_version"]
    cases = get_verified_forecasts(
        workspace.input("forecast_log"), _read_observed_days(workspace), keys
    )
    cases = materialize(
        cases.withColumn("versions", count("*").over(Window.partitionBy(*FORECAST_KEY)))
    )
    version_counts = cases.groupBy(HORIZON).agg(
        count_distinct("model_version").alias("versions")
    )
    shared_cases = salted_join(
        cases, version_counts, [HORIZON, "versions"], spread_by=[SITE, TARGET_DATE]
    )
    evaluation = metrics.evaluate(shared_cases, [HORIZON, "model_version"])

    # All versions of a horizon use the same cases, so the exact AUC numerator is enough to rank them.
    ranking_window = Window.partitionBy(HORIZON).orderBy(
        desc("half_wins"), desc("model_version")
    )
    ranking = materialize(
        evaluation.select(
            HORIZON,
            "model_version",
            (col("positives") + col("negatives")).alias("case_count"),
            "positives",
            "roc_auc",
            (row_number().over(ranking_window) == 1).alias("is_champion"),
        )
    )
    unregistered = ModelRegistry(workspace.model_store()).assign(
        "champion", STORM.name, ranking.filter("is_champion")
    )
    workspace.store.report("unregistered_champions", unregistered)
    return ranking


def site_hindcast_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute next-day forecast metrics per site and month.

    This exposes site-specific or seasonal degradation that the overall metrics would hide.
    """
    next_day_cases = _load_verified_cases(spark, data_dir, store_dir).filter(
        col(HORIZON) == 1
    )
    monthly_cases = next_day_cases.withColumn(
        "month_start", trunc(TARGET_DATE, "month")
    )
    # Each site-month has at most 31 cases, so there is no need to split it into blocks.
    return metrics.evaluate(
        monthly_cases, [SITE, "month_start"], values_per_block=None
    ).selectExpr(
        SITE,
        "month_start",
        "positives + negatives AS case_count",
        "positives",
        *metrics.METRIC_COLUMNS,
        "roc_auc"
    )


def forecast_skill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the Brier score (mean squared error) and skill scores against persistence and climatology baselines.

    Persistence predicts the scored day's outcome; climatology predicts the storm rate across the cases. A skill
    score above 0 beats the baseline, and 1 is perfect. Returns one row per horizon, using only cases whose scored
    day has an observed ap.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    scored_date = date_sub(TARGET_DATE, HORIZON)
    was_storm = threshold_indicator(col("ap"), AP_THRESHOLD)
    scored_days = (
        _read_observed_days(workspace, scored_date)
        .select(*SITE_DAY, was_storm.alias("persisted"))
        .dropna()
    )
    cases = get_verified_forecasts(
        workspace.input("forecast_log"), _read_observed_days(workspace)
    ).withColumn(DATE, scored_date)
    scores = (
        cases.join(scored_days, list(SITE_DAY))
        .groupBy(HORIZON)
        .agg(
            count("*").alias("case_count"),
            expr("avg(pow(probability - outcome, 2)) AS brier_score"),
            expr("avg(int(persisted <> outcome)) AS persistence_score"),
            expr("avg(outcome) * (1 - avg(outcome)) AS climatology_score"),
        )
    )
    return scores.selectExpr(
        "*",
        "1 - try_divide(brier_score, persistence_score) AS skill_over_persistence",
        "1 - try_divide(brier_score, climatology_score) AS skill_over_climatology",
    )


def storm_warnings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each storm (a run of consecutive storm days at a site) with the warning lead time for its onset.

    Daily metrics reward predicting a storm that is already under way; this measures the actual advance warning.
    ``onset_forecasts`` counts the horizons with a probability for the first day, and ``warning_days`` is the
    longest horizon that predicted a storm, or null if none did.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    storm_days = workspace.read(GEOMAGNETIC.name).filter(col("ap") >= AP_THRESHOLD)
    storms = SITE_SERIES.runs(storm_days, F.max("ap").alias("peak_ap"))
    warnings = (
        with_prediction(get_current_forecasts(workspace.input("forecast_log")))
        .groupBy(SITE, col(TARGET_DATE).alias("first_date"))
        .agg(
            count("probability").alias("onset_forecasts"),
            F.max(when(col("prediction") == 1, col(HORIZON))).alias("warning_days"),
        )
    )
    return storms.join(warnings, [SITE, "first_date"], "left").fillna(
        {"onset_forecasts": 0}
    )


def _read_observed_days(workspace: Workspace, day: Column | None = None) -> DataFrame:
    """Read the geomagnetic table, pruned by the forecast log's ``day`` values (the target date by default)."""
    forecasts = workspace.input("forecast_log").withColumn(
        DATE, col(TARGET_DATE) if day is None else day
    )
    return workspace.read(GEOMAGNETIC.name, Days.of(forecasts, DATE))


def _load_verified_cases(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    workspace = Workspace(spark, data_dir, store_dir)
    return get_verified_forecasts(
        workspace.input("forecast_log"), _read_observed_days(workspace)
    )
