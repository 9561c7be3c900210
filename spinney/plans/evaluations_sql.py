"""DuckDB reference SQL for the queries in `spinney.plans.evaluations` that have exact results."""

from spinney.plans.shared_sql import VALID_PREDICTIONS, quality


def _format_ratio_sql(numerator: str, denominator: str) -> str:
    millionths = f"((2000000 * {numerator}::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0))::BIGINT"
    return f"coalesce(printf('%d.%06d', {millionths} // 1000000, {millionths} % 1000000), 'NaN')"


PREDICTION_METRICS = f"""
WITH {VALID_PREDICTIONS}, {quality("valid", "eval_id")}
SELECT eval_id, count(v.label) AS n_rows, count(*) - count(v.label) AS n_invalid,
       count(*) FILTER (v.score >= 0.5 AND v.label = 1) AS tp, count(*) FILTER (v.score >= 0.5 AND v.label = 0) AS fp,
       count(*) FILTER (v.score < 0.5 AND v.label = 0) AS tn, count(*) FILTER (v.score < 0.5 AND v.label = 1) AS fn,
       accuracy, auc
FROM delivered LEFT JOIN valid v USING (eval_id, row_no) LEFT JOIN quality USING (eval_id)
GROUP BY eval_id, accuracy, auc
"""

ROC_CURVE_POINTS = f"""
WITH {VALID_PREDICTIONS}, points AS (
    SELECT DISTINCT eval_id, dense_rank() OVER downward AS point_no, score AS threshold,
           (sum(label) OVER downward)::BIGINT AS tp, (sum(1 - label) OVER downward)::BIGINT AS fp,
           sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
    FROM valid WINDOW whole AS (PARTITION BY eval_id), downward AS (PARTITION BY eval_id ORDER BY score DESC)
)
SELECT eval_id, point_no, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       (tp + negatives - fp) / (positives + negatives) AS accuracy
FROM points
"""

RESULT_LINE_SINK = f"""
WITH {VALID_PREDICTIONS}, {quality("valid", "eval_id")}
SELECT eval_id, 'RESULT label=' || eval_id || ' testCount=' || coalesce(n_test, 0)
       || ' accuracy=' || {_format_ratio_sql("n_correct", "n_test")}
       || ' auc=' || {_format_ratio_sql("half_wins", "half_pairs")} AS line
FROM (SELECT DISTINCT eval_id FROM predictions) LEFT JOIN quality USING (eval_id)
"""
