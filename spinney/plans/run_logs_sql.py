"""DuckDB SQL equivalents of the queries in `spinney.plans.run_logs`."""

from spinney.plans.shared_sql import CONFIGURATION_COLUMNS, LOG_RECORDS

_LAST_RESULTS = f"""{LOG_RECORDS}, last_results AS (
    FROM results QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, {CONFIGURATION_COLUMNS})
)"""

_TIMINGS = f"""{LOG_RECORDS}, timings AS (
    SELECT study_id, coalesce(mode, 'unknown') AS mode, sweep_size, n_train,
           coalesce(core_nodes, 0) AS core_nodes, seconds
    FROM records JOIN job_runs USING (run_id)
    WHERE kind = 'SCALING' AND sweep_size IS NOT NULL AND n_train > 0 AND seconds > 0 AND state = 'COMPLETED'
), means AS (
    SELECT study_id, mode, sweep_size, n_train, core_nodes, count(*) AS n_timings, avg(seconds) AS seconds
    FROM timings GROUP BY ALL
)"""

RESULT_SUMMARY = """
SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY started_at, run_id, line_no) AS position,
       run_id, line_no, line
FROM (SELECT DISTINCT * FROM log_lines) JOIN job_runs USING (run_id)
WHERE starts_with(line, 'RESULT') OR starts_with(line, 'SCALING')
"""

RESULT_RECORDS = f"""
WITH {LOG_RECORDS}
SELECT run_id, line_no, kind, label, model, mode, sampling, aggregation, num_models, max_depth, max_nodes,
       coalesce(n_train, total_rows) AS n_train, n_test, sweep_size, total_trained, accuracy, auc, fraction,
       coalesce(seconds, train_seconds) AS seconds
FROM records
"""

BEST_CONFIGS_PER_SWEEP = f"""
WITH {_LAST_RESULTS}
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY auc DESC, num_models, line_no))::INT AS place,
       {CONFIGURATION_COLUMNS}, accuracy, auc
FROM last_results QUALIFY place <= 3
"""

LEVER_EFFECTS = f"""
WITH {_LAST_RESULTS}, levels AS (
    SELECT study_id, auc, unnest(['num_models', 'max_depth', 'sampling', 'aggregation']) AS lever,
           unnest([num_models::TEXT, max_depth::TEXT, split_part(sampling, '(', 1), aggregation]) AS level
    FROM last_results JOIN job_runs USING (run_id)
)
SELECT study_id, lever, level, count(*) AS n_results, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc
FROM levels GROUP BY ALL
"""

RESULT_REPEATABILITY = f"""
WITH {LOG_RECORDS}, sized AS (
    FROM results WHERE n_train IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, n_train, {CONFIGURATION_COLUMNS})
)
SELECT study_id, n_train, {CONFIGURATION_COLUMNS}, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT core_nodes)::INT AS n_cluster_sizes,
       min(auc) AS min_auc, max(auc) AS max_auc, max(auc) - min(auc) AS spread
FROM sized JOIN job_runs USING (run_id) GROUP BY ALL HAVING n_runs >= 2
"""

MISSING_SWEEP_CONFIGS = f"""
WITH {LOG_RECORDS},
sizes AS (SELECT run_id, unnest([10, 20, 40, 80])::BIGINT AS num_models FROM job_runs WHERE job = 'sweep'),
limits AS (SELECT *, unnest([5, 10, 20])::BIGINT AS max_depth, unnest([20, 50, 100])::BIGINT AS max_nodes FROM sizes),
samplings AS (SELECT *, unnest(['Disjoint', 'SampledFraction']) AS sampling FROM limits)
SELECT *, unnest(['MajorityVote', 'MeanProbability']) AS aggregation FROM samplings
EXCEPT
SELECT run_id, num_models, max_depth, max_nodes,
       if(starts_with(sampling, 'SampledFraction('), 'SampledFraction', sampling), aggregation
FROM results
"""

BASELINE_GAP_REPORT = f"""
WITH {LOG_RECORDS},
listed AS (FROM records JOIN job_runs USING (run_id) WHERE kind = 'RESULT' AND auc IS NOT NULL),
best AS (
    FROM listed WHERE model IS NULL AND num_models IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY auc DESC, run_id, line_no) = 1
)
SELECT b.run_id, b.line_no, study_id, b.model, b.auc AS baseline_auc, b.train_seconds,
       best.run_id AS ensemble_run_id, best.num_models, best.auc AS ensemble_auc, best.auc - b.auc AS auc_gap
FROM listed b LEFT JOIN best USING (study_id) WHERE b.model IS NOT NULL
"""

SPEEDUP_REPORT = f"""
WITH {_TIMINGS}
SELECT *, min(core_nodes) OVER series AS base_nodes, arg_min(seconds, core_nodes) OVER series / seconds AS speedup,
       speedup * base_nodes / core_nodes AS efficiency
FROM means WHERE core_nodes >= 1 WINDOW series AS (PARTITION BY study_id, mode, sweep_size, n_train)
"""

INPUT_SIZE_REPORT = f"""
WITH {_TIMINGS}
SELECT study_id, mode, sweep_size, core_nodes, n_train, n_timings, seconds,
       seconds * 1000000 / n_train AS seconds_per_million, n_train / min(n_train) OVER series AS size_ratio,
       seconds / arg_min(seconds, n_train) OVER series AS time_ratio
FROM means WINDOW series AS (PARTITION BY study_id, mode, sweep_size, core_nodes)
"""

SEARCH_MODE_SAVING = f"""
WITH {_TIMINGS}
SELECT study_id, core_nodes, sweep_size, n_train, s.n_timings AS n_shared, n.n_timings AS n_naive,
       s.seconds AS shared_seconds, n.seconds AS naive_seconds, n.seconds / s.seconds AS naive_over_shared
FROM means s JOIN means n USING (study_id, core_nodes, sweep_size, n_train)
WHERE s.mode = 'shared' AND n.mode = 'naive'
"""
