"""DuckDB reference queries for the final results of `spinney.streaming.logs`."""

from spinney.plans.shared_sql import (
    CONFIGURATION_COLUMNS,
    LOG_RECORDS,
    integer_token_sql,
    decimal_token_sql,
)

RESULTS_TABLE_UPSERT = f"""
WITH {LOG_RECORDS}
SELECT study_id, label, {CONFIGURATION_COLUMNS}, run_id, accuracy, auc, count(*) OVER versions AS n_versions
FROM results JOIN job_runs USING (run_id) WHERE label IS NOT NULL
WINDOW versions AS (PARTITION BY study_id, label, {CONFIGURATION_COLUMNS})
QUALIFY row_number() OVER (versions ORDER BY started_at DESC, run_id DESC, line_no DESC) = 1
"""

STREAM_SWEEP_PROGRESS = f"""
SELECT run_id, count(*) AS n_lines, count(*) FILTER (starts_with(line, 'RESULT ')) AS n_results,
       max({decimal_token_sql("auc")}) FILTER (starts_with(line, 'RESULT ')) AS best_auc,
       max({integer_token_sql("sweepSize")}) FILTER (starts_with(line, '[scaling] ')) AS planned,
       count(*) FILTER (starts_with(line, 'SCALING ')) > 0 AS finished, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM log_lines) GROUP BY run_id
"""
