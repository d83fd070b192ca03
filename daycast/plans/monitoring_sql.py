"""DuckDB SQL equivalents of the ``monitoring`` jobs."""

from daycast.plans import shared_sql as sql


def _verified_cases(forecasts: str) -> str:
    return f"""(
        SELECT f.*, ap, (ap >= 15)::INT AS outcome, (probability >= 0.5)::INT AS prediction
        FROM {forecasts} f JOIN {sql.STORED_INDEX} g ON g.site_id = f.site_id AND obs_date = target_date
        WHERE probability IS NOT NULL AND ap IS NOT NULL)"""


def _with_mid_rank(cases: str, keys: str) -> str:
    """Build a subquery that adds each case's mid-rank, used to compute AUC from the rank-sum statistic."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mid_rank
        FROM {cases})"""


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_VERIFIED_CASES = _verified_cases(sql.CURRENT_FORECASTS)
_POSITIVES = "count(*) FILTER (outcome = 1)"
_AUC = f"""
    (sum(mid_rank * outcome) - {_POSITIVES} * ({_POSITIVES} + 1) / 2)
    / nullif({_POSITIVES} * (count(*) - {_POSITIVES}), 0) AS roc_auc"""
_ACCURACY = f"{_ratio_or_zero('tp + tn', 'tp + fp + fn + tn')} AS accuracy"
_PRECISION_RECALL_F1 = f"""
    {_ratio_or_zero("tp", "tp + fp")} AS "precision", {_ratio_or_zero("tp", "tp + fn")} AS recall,
    {_ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1"""

HINDCAST_NEXT_DAY = f"""
    SELECT f.site_id, target_date, probability, (probability >= 0.5)::INT AS prediction, ap AS observed_ap,
           (ap >= 15)::INT AS outcome, prediction = outcome AS hit, probability - outcome AS "error"
    FROM {sql.CURRENT_FORECASTS} f LEFT JOIN {sql.STORED_INDEX} g ON g.site_id = f.site_id AND obs_date = target_date
    WHERE horizon_days = 1"""

CONFUSION_MATRIX = f"""
    SELECT horizon_days, unnest([1, 0, 1, 0]) AS outcome, unnest([1, 1, 0, 0]) AS prediction,
           unnest([tp, fp, fn, tn]) AS case_count
    FROM (SELECT horizon_days, {sql.CONFUSION_AGGREGATES} FROM {_VERIFIED_CASES} GROUP BY ALL)"""

BINARY_METRICS = f"SELECT horizon_days, {sql.CONFUSION_AGGREGATES}, {_ACCURACY}, {_PRECISION_RECALL_F1} FROM {_VERIFIED_CASES} GROUP BY horizon_days"

CLASS_REPORT = f"""
    WITH classes AS (
        SELECT horizon_days, wanted, count(*) FILTER (outcome = wanted AND prediction = wanted) AS tp,
               count(*) FILTER (outcome <> wanted AND prediction = wanted) AS fp,
               count(*) FILTER (outcome = wanted AND prediction <> wanted) AS fn, {_PRECISION_RECALL_F1}, tp + fn AS support
        FROM (SELECT *, unnest([0, 1]) AS wanted FROM {_VERIFIED_CASES}) GROUP BY horizon_days, wanted)
    SELECT horizon_days, wanted::VARCHAR AS row_name, "precision", recall, f1, support FROM classes
    UNION ALL
    SELECT horizon_days, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY horizon_days
    UNION ALL
    SELECT horizon_days, 'weighted avg', sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY horizon_days
    UNION ALL
    SELECT horizon_days, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY horizon_days"""

ROC_AUC = f"""
    SELECT horizon_days, {_POSITIVES} AS positives, count(*) - positives AS negatives, {_AUC}
    FROM {_with_mid_rank(_VERIFIED_CASES, "horizon_days")} GROUP BY horizon_days"""

THRESHOLD_SWEEP = f"""
    SELECT *, row_number() OVER (PARTITION BY horizon_days ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
    FROM (SELECT *, {_PRECISION_RECALL_F1}
          FROM (SELECT DISTINCT horizon_days, probability AS threshold, (sum(outcome) OVER above)::BIGINT AS tp,
                       (sum(1 - outcome) OVER above)::BIGINT AS fp, (sum(outcome) OVER horizon - tp)::BIGINT AS fn,
                       (sum(1 - outcome) OVER horizon - fp)::BIGINT AS tn
                FROM {_VERIFIED_CASES}
                WINDOW above AS (PARTITION BY horizon_days ORDER BY probability DESC),
                       horizon AS (PARTITION BY horizon_days)))"""

RISK_CATEGORY_OUTCOMES = f"""
    SELECT horizon_days, {sql.RISK_CATEGORY_EXPR} AS category, count(*) AS case_count, {_POSITIVES} AS positives,
           avg(probability) AS mean_probability, positives / case_count AS observed_rate
    FROM {_VERIFIED_CASES} GROUP BY horizon_days, category"""

CHAMPION_SELECTION = f"""
    WITH candidates AS
        {_verified_cases(sql.latest_per_key(sql.FORECAST_LOG, "site_id, target_date, horizon_days, model_version", "forecast_id DESC"))},
    shared AS (
        FROM candidates
        QUALIFY count(*) OVER (PARTITION BY site_id, target_date, horizon_days)
                = count(DISTINCT model_version) OVER (PARTITION BY horizon_days))
    SELECT *, row_number() OVER (PARTITION BY horizon_days ORDER BY roc_auc DESC, model_version DESC) = 1 AS is_champion
    FROM (SELECT horizon_days, model_version, count(*) AS case_count, {_POSITIVES} AS positives, {_AUC}
          FROM {_with_mid_rank("shared", "horizon_days, model_version")} GROUP BY horizon_days, model_version)"""

SITE_HINDCAST_METRICS = f"""
    WITH monthly AS (
        SELECT *, date_trunc('month', target_date)::DATE AS month_start FROM {_VERIFIED_CASES} WHERE horizon_days = 1)
    SELECT site_id, month_start, tp + fp + fn + tn AS case_count, tp + fn AS positives, {_ACCURACY}, {_PRECISION_RECALL_F1}, roc_auc
    FROM (SELECT site_id, month_start, {sql.CONFUSION_AGGREGATES}, {_AUC}
          FROM {_with_mid_rank("monthly", "site_id, month_start")} GROUP BY site_id, month_start)"""

FORECAST_SKILL = f"""
    SELECT horizon_days, count(*) AS case_count, avg((probability - outcome) ** 2) AS brier_score,
           avg(((scored.ap >= 15)::INT - outcome) ** 2) AS persistence_score, var_pop(outcome) AS climatology_score,
           1 - brier_score / nullif(persistence_score, 0) AS skill_over_persistence,
           1 - brier_score / nullif(climatology_score, 0) AS skill_over_climatology
    FROM {_VERIFIED_CASES} c JOIN {sql.STORED_INDEX} scored
      ON scored.site_id = c.site_id AND scored.obs_date = target_date - horizon_days AND scored.ap IS NOT NULL
    GROUP BY horizon_days"""

STORM_WARNINGS = f"""
    WITH stormy AS (
        SELECT *, CASE WHEN obs_date - 1 IS DISTINCT FROM lag(obs_date) OVER (PARTITION BY site_id ORDER BY obs_date)
                       THEN obs_date END AS onset
        FROM {sql.STORED_INDEX} WHERE ap >= 15),
    storms AS (
        SELECT site_id, first_date, max(obs_date) AS last_date, count(*)::INT AS run_days, max(ap) AS peak_ap
        FROM (SELECT *, max(onset) OVER (PARTITION BY site_id ORDER BY obs_date) AS first_date FROM stormy)
        GROUP BY ALL)
    SELECT s.*, count(probability) AS onset_forecasts, max(horizon_days) FILTER (probability >= 0.5) AS warning_days
    FROM storms s LEFT JOIN {sql.CURRENT_FORECASTS} f ON f.site_id = s.site_id AND target_date = first_date
    GROUP BY ALL"""
