"""Per-group binary classification metrics.

Functions that take ``predictions`` expect one row per prediction with a non-null ``probability`` and an
``outcome`` of 0 or 1. Class 1 is the positive class, and ratios with a zero denominator evaluate to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from daycast.domain import DECISION_THRESHOLD
from daycast.functions.values import fraction_sort_key, ratio_or_zero
from daycast.operators.impute import MERGE_GROUPS
from daycast.operators.ranks import VALUES_PER_BLOCK, with_running_totals

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1")


def confusion_aggregates(
    threshold: Column | float = DECISION_THRESHOLD,
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. Rows with a null input are not counted."""
    predicted = col("probability") >= threshold
    actual = col("outcome") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def compute_confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with its four confusion matrix counts."""
    return predictions.groupBy(*keys).agg(*confusion_aggregates())


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            **_precision_recall_f1(tp, fp, fn),
        }
    )


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    return counts.selectExpr(
        *keys,
        "stack(4, 1, 1, tp, 0, 1, fp, 1, 0, fn, 0, 0, tn) AS (outcome, prediction, case_count)",
    )


def compute_per_class_metrics(counts: DataFrame) -> DataFrame:
    """Return two metric rows per row of confusion counts, each treating one ``label`` as the positive class."""
    per_class = counts.selectExpr(
        "*",
        "stack(2, 0, tn, tn + fn, tn + fp, 1, tp, tp + fp, tp + fn) AS (label, correct, predicted, support)",
    )
    correct = col("correct")
    return per_class.withColumns(
        _precision_recall_f1(
            correct, col("predicted") - correct, col("support") - correct
        )
    )


def class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per group: one per class, the macro and support-weighted averages, and accuracy."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in pos_metrics
    }
    null_metric = lit(None).cast("double")
    accuracy = {
        "precision": null_metric,
        "recall": null_metric,
        "f1": ratio_or_zero(tp + tn, total),
    }

    def build_row(row_name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_columns = (value.alias(name) for name, value in metrics.items())
        return struct(
            lit(row_name).alias("row_name"), *metric_columns, support.alias("support")
        )

    report = array(
        build_row("0", neg_metrics, negatives),
        build_row("1", pos_metrics, positives),
        build_row("macro avg", macro, total),
        build_row("weighted avg", weighted, total),
        build_row("accuracy", accuracy, total),
    )
    return counts.select(*keys, inline(report))


def evaluate(
    predictions: DataFrame,
    keys: Sequence[str],
    values_per_block: int | None = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute class counts, confusion counts, classification metrics and the exact ROC AUC for each group.

    The AUC is the fraction of positive-negative pairs in which the positive has the higher probability, with
    ties counting half. It is null if only one class is present. No pairwise join is needed: each distinct
    probability only requires the number of negatives below it. ``half_wins`` is the exact numerator, doubled to
    keep it an integer (twice the Mann-Whitney U statistic).
    """
    return evaluate_counts(_with_class_counts(predictions), keys, values_per_block)


def evaluate_counts(
    counts: DataFrame,
    keys: Sequence[str],
    values_per_block: int | None = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute the ``evaluate`` metrics from pre-aggregated ``positives`` and ``negatives`` counts per probability."""
    cumulative_counts = _cumulative_class_counts(counts, keys, values_per_block)
    predicted = col("probability") >= DECISION_THRESHOLD
    totals = cumulative_counts.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(when(predicted, col("positives")).otherwise(0)).alias("tp"),
        F.sum(when(predicted, col("negatives")).otherwise(0)).alias("fp"),
        expr(
            "sum(CAST(positives AS DECIMAL(19, 0)) * (2 * negatives_below + negatives)) AS half_wins"
        ),
    )
    return with_classification_metrics(
        totals.selectExpr(
            "*",
            "positives - tp AS fn",
            "negatives - fp AS tn",
            "try_divide(double(half_wins), 2 * double(positives) * negatives) AS roc_auc",
        )
    )


def compute_approx_auc(
    predictions: DataFrame, keys: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Compute exact class counts and an approximate ROC AUC per group, with error below ``1.5 / num_quantiles``.

    A KLL sketch summarizes each class as ``num_quantiles`` evenly spaced quantiles, so only sketches are
    shuffled, and they are merged in two stages. Unlike with equal-width binning, the error bound holds however
    tightly the probabilities cluster.
    """
    ranks_sql = ", ".join(f"{(k + 0.5) / num_quantiles}D" for k in range(num_quantiles))
    sketch_size = 20 * num_quantiles
    partial_sketches = predictions.groupBy(
        *keys, "outcome", spark_partition_id() % MERGE_GROUPS
    ).agg(
        count("*").alias("class_size"),
        expr(f"kll_sketch_agg_double(probability, {sketch_size}) AS sketch"),
    )
    class_quantiles = partial_sketches.groupBy(*keys, "outcome").agg(
        F.sum("class_size").alias("class_size"),
        expr(
            f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {sketch_size}), array({ranks_sql})) AS quantiles"
        ),
    )

    def get_class_value(outcome: int, column: str) -> Column:
        return F.max(when(col("outcome") == outcome, col(column)))

    pivoted = class_quantiles.groupBy(*keys).agg(
        coalesce(get_class_value(1, "class_size"), lit(0)).alias("positives"),
        coalesce(get_class_value(0, "class_size"), lit(0)).alias("negatives"),
        get_class_value(1, "quantiles").alias("high"),
        get_class_value(0, "quantiles").alias("low"),
    )
    numerator_sql = "aggregate(high, 0, (won, p) -> won + size(filter(low, n -> n < p)) + size(filter(low, n -> n <= p)))"
    auc = when(
        col("low").isNotNull(),
        expr(numerator_sql) / (2 * num_quantiles * num_quantiles),
    )
    return pivoted.select(*keys, "positives", "negatives", auc.alias("roc_auc"))


def threshold_sweep(
    predictions: DataFrame,
    keys: Sequence[str],
    values_per_block: int | None = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute confusion counts and metrics using each distinct probability as the decision ``threshold``.

    ``is_best`` flags the highest F1 in each group, compared as an exact fraction; ties go to the higher threshold.
    """
    sweep = _cumulative_class_counts(
        _with_class_counts(predictions), keys, values_per_block
    ).selectExpr(
        *keys,
        "probability AS threshold",
        "positives_total - positives_below AS tp",
        "negatives_total - negatives_below AS fp",
        "positives_below AS fn",
        "negatives_below AS tn",
    )
    sort_key = struct(fraction_sort_key("2 * tp", "2 * tp + fp + fn"), "threshold")
    best_thresholds = sweep.groupBy(*keys).agg(
        F.max(sort_key)["threshold"].alias("threshold"), lit(True).alias("is_best")
    )
    # Including the threshold in the join key avoids skew by spreading each group's rows across tasks.
    flagged = sweep.join(best_thresholds, [*keys, "threshold"], "left").fillna(
        {"is_best": False}
    )
    return with_classification_metrics(flagged).select(
        *keys, "threshold", *CONFUSION_COLUMNS, "precision", "recall", "f1", "is_best"
    )


def _with_class_counts(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {"positives": col("outcome"), "negatives": 1 - col("outcome")}
    )


def _cumulative_class_counts(
    counts: DataFrame, keys: Sequence[str], values_per_block: int | None
) -> DataFrame:
    count_columns = ["positives", "negatives"]
    totals = counts.groupBy(*keys, "probability").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return with_running_totals(
        totals, keys, "probability", count_columns, values_per_block
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
