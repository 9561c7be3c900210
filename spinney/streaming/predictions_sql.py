"""DuckDB reference queries for the final results of `spinney.streaming.predictions`."""

from spinney.plans.shared_sql import VALID_PREDICTIONS, quality

STREAM_HOURLY_ACCURACY = f"""
WITH {VALID_PREDICTIONS}
SELECT eval_id, date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start, count(*) AS n_rows,
       count(*) FILTER ((score >= 0.5)::INT = label) AS n_correct, n_correct / n_rows AS accuracy,
       avg(score) AS mean_score
FROM valid WHERE scored_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_PREDICTION_METRICS = f"""
WITH {VALID_PREDICTIONS}, binned AS (SELECT eval_id, label, floor(score * 1024) / 1024 AS score FROM valid),
{quality("binned", "eval_id")}
SELECT eval_id, n_test AS n_rows, accuracy, auc AS binned_auc FROM quality
"""
