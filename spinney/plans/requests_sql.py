"""DuckDB SQL equivalents of the queries in `spinney.plans.requests` that do not train models."""

from spinney.plans.shared_sql import usable_rows_sql

REQUEST_VALIDATION = """
WITH filled AS (
    SELECT request_id, coalesce(num_models, 10) AS num_models, coalesce(max_depth, 20) AS max_depth,
           coalesce(max_nodes, 100) AS max_nodes, coalesce(node_size, 5) AS node_size,
           coalesce(sampling, 'Disjoint') AS sampling, fraction, coalesce(aggregation, 'MajorityVote') AS aggregation
    FROM experiment_requests
), checked AS (
    SELECT *, CASE
        WHEN num_models < 1 THEN 'bad_num_models'
        WHEN max_depth < 1 OR max_nodes < 1 OR node_size < 1 THEN 'bad_tree'
        WHEN sampling NOT IN ('Disjoint', 'SampledFraction') THEN 'bad_sampling'
        WHEN sampling = 'SampledFraction' AND (NOT isfinite(fraction) OR fraction <= 0) THEN 'bad_fraction'
        WHEN aggregation NOT IN ('MajorityVote', 'MeanProbability') THEN 'bad_aggregation'
        ELSE 'ok' END AS status
    FROM filled
)
SELECT request_id, status, num_models, max_depth, max_nodes, node_size, sampling,
       CASE WHEN status = 'ok' AND sampling = 'SampledFraction' THEN coalesce(fraction, 1 / num_models) END AS fraction,
       aggregation
FROM checked
"""

SHARED_TRAINING_PLAN = f"""
WITH valid AS (
    SELECT *, (SELECT count(*) FROM ({usable_rows_sql("train_rows")})) AS total
    FROM ({REQUEST_VALIDATION}) WHERE status = 'ok'
)
SELECT min(request_id) AS first_request_id, num_models, max_depth, max_nodes, node_size, sampling, fraction,
       count(*) AS n_requests, count(DISTINCT aggregation)::INT AS n_aggregations,
       if(sampling = 'Disjoint', total / num_models, total * fraction) AS expected_bag_rows,
       expected_bag_rows * num_models AS expected_total_rows
FROM valid GROUP BY num_models, max_depth, max_nodes, node_size, sampling, fraction, total
"""
