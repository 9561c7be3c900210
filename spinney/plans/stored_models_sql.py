"""DuckDB SQL equivalents of the queries in `spinney.plans.stored_models`."""

from spinney.plans.shared_sql import (
    RANKED_TRAIN_ROWS,
    TEST_ROW_TRAVERSAL,
    TREES,
    quality,
    tree_traversal_sql,
)

ENSEMBLE_EXPORT = f"""
WITH RECURSIVE {TREES}, reachable AS (
    SELECT *, feature IS NOT NULL AND threshold IS NOT NULL AS has_rule FROM tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT c.*, c.feature IS NOT NULL AND c.threshold IS NOT NULL
    FROM reachable p JOIN tree_nodes c
      ON (c.ensemble_id, c.model_no, c.node_no // 2) = (p.ensemble_id, p.model_no, p.node_no)
    WHERE p.has_rule
), records AS (
    SELECT ensemble_id, model_no, list(node_no ORDER BY node_no) AS numbers,
           list(if(has_rule, feature, -1) ORDER BY node_no) AS feat,
           list(if(has_rule, threshold, 0) ORDER BY node_no) AS thr, list(prob ORDER BY node_no) AS prob
    FROM reachable GROUP BY ALL
)
SELECT ensemble_id, model_no, position::INT AS position, feat, thr,
       list_transform(numbers, lambda n: coalesce(list_position(numbers, 2 * n), 0) - 1) AS left_child,
       list_transform(numbers, lambda n: coalesce(list_position(numbers, 2 * n + 1), 0) - 1) AS right_child, prob
FROM records JOIN trees USING (ensemble_id, model_no)
"""

LEAF_PROBABILITY_REFIT = f"""
WITH RECURSIVE {RANKED_TRAIN_ROWS}, {tree_traversal_sql("FROM ranked", "row_idx % n_trees = position")}
SELECT ensemble_id, model_no, node_no, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       coalesce(avg(label), any_value(prob)) AS prob
FROM tree_nodes LEFT JOIN (visits JOIN walkers USING (row_id)) USING (ensemble_id, model_no, node_no)
GROUP BY ALL
"""

STORED_ENSEMBLE_AUDIT = """
WITH checked AS (
    SELECT *, (SELECT count(*) FROM tree_nodes c
               WHERE (c.ensemble_id, c.model_no, c.node_no // 2) = (n.ensemble_id, n.model_no, n.node_no)) AS children
    FROM tree_nodes n
), trees AS (
    SELECT ensemble_id, model_no, count(*) AS nodes, min(node_no) > 1 AS rootless,
           count(*) FILTER (feature IS NOT NULL AND (threshold IS NULL OR children < 2)) AS broken,
           count(*) - count(feature) AS leaves, floor(log2(max(node_no)))::INT AS deepest
    FROM checked GROUP BY ensemble_id, model_no
)
SELECT ensemble_id, count(model_no)::INT AS n_trees, coalesce(sum(nodes), 0)::BIGINT AS n_nodes,
       (count(*) FILTER (rootless))::INT AS n_rootless, coalesce(sum(broken), 0)::BIGINT AS n_broken,
       coalesce(max(leaves), 0)::INT AS most_leaves, max(deepest) AS depth,
       n_nodes > 0 AND n_trees = num_models AND n_rootless = 0 AND n_broken = 0
           AND depth <= max_depth AND most_leaves <= max_nodes AS is_sound
FROM ensembles LEFT JOIN trees USING (ensemble_id) GROUP BY ensemble_id, num_models, max_depth, max_nodes
"""

TREE_PROBABILITIES = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}
SELECT ensemble_id, row_id, label, probs FROM combined
"""

MAJORITY_VOTE_SCORES = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}
SELECT ensemble_id, row_id, label, votes, votes / n_trees AS score, (2 * votes > n_trees)::INT AS predicted_label
FROM combined
"""

MEAN_PROBABILITY_SCORES = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}
SELECT ensemble_id, row_id, label, mean AS score, (mean >= 0.5)::INT AS predicted_label FROM combined
"""

STORED_ENSEMBLE_EVALUATION = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}, usable AS (
    SELECT ensemble_id, coalesce(aggregation, 'MajorityVote') AS aggregation, count(*)::INT AS size
    FROM ensembles JOIN trees USING (ensemble_id)
    WHERE coalesce(aggregation, 'MajorityVote') IN ('MajorityVote', 'MeanProbability') GROUP BY ALL
), scored AS (
    SELECT ensemble_id, label, if(aggregation = 'MajorityVote', votes / n_trees, mean) AS score
    FROM combined JOIN usable USING (ensemble_id)
), {quality("scored", "ensemble_id")}
SELECT ensemble_id, aggregation, size AS n_trees, coalesce(n_test, 0) AS n_test, accuracy, auc
FROM usable LEFT JOIN quality USING (ensemble_id)
"""
