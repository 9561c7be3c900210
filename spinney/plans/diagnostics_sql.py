"""DuckDB reference SQL for the queries in `spinney.plans.diagnostics`."""

from spinney.plans.shared_sql import GINI_GAIN, TEST_ROW_TRAVERSAL, quality

_NODE_COUNTS = f"""{TEST_ROW_TRAVERSAL}, counted AS (
    SELECT ensemble_id, model_no, node_no, feature, threshold, count(row_id) AS n_rows,
           count(*) FILTER (walkers.label = 1) AS n_positive, count(answers.prob) AS n_stopped
    FROM tree_nodes SEMI JOIN trees USING (ensemble_id, model_no)
    LEFT JOIN visits USING (ensemble_id, model_no, node_no) LEFT JOIN walkers USING (row_id)
    LEFT JOIN answers USING (ensemble_id, model_no, node_no, row_id)
    GROUP BY ALL
)"""

NODE_ROW_COUNTS = f"""
WITH RECURSIVE {_NODE_COUNTS}
SELECT * EXCLUDE (feature, threshold), n_positive / nullif(n_rows, 0) AS positive_share FROM counted
"""

FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {_NODE_COUNTS}, splits AS (
    SELECT p.ensemble_id, p.feature, p.n_rows, p.n_positive, l.n_rows AS n_left, l.n_positive AS positive_left
    FROM counted p
    JOIN counted l ON (l.ensemble_id, l.model_no, l.node_no) = (p.ensemble_id, p.model_no, 2 * p.node_no)
    JOIN counted r ON (r.ensemble_id, r.model_no, r.node_no) = (p.ensemble_id, p.model_no, 2 * p.node_no + 1)
    WHERE p.feature IS NOT NULL AND p.threshold IS NOT NULL
)
SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY ensemble_id), 0) AS importance
FROM (SELECT ensemble_id, feature, count(*) AS n_splits, sum(coalesce({GINI_GAIN}, 0)) AS gain FROM splits GROUP BY ALL)
"""

MEMBER_TREE_EVALUATION = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}, scored AS (SELECT *, prob AS score FROM answers),
{quality("scored", "ensemble_id, model_no")}
SELECT ensemble_id, model_no, coalesce(n_test, 0) AS n_test, accuracy, auc
FROM trees LEFT JOIN quality USING (ensemble_id, model_no)
"""

STORED_PREFIX_CURVE = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}, scored AS (
    SELECT *, sum(vote) OVER (PARTITION BY ensemble_id, row_id ORDER BY model_no) / (position + 1) AS score
    FROM answers
), {quality("scored", "ensemble_id, position")}
SELECT ensemble_id, (position + 1)::INT AS num_models, coalesce(n_test, 0) AS n_test, accuracy, auc
FROM trees LEFT JOIN quality USING (ensemble_id, position)
"""

VOTE_TIE_AUDIT = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}
SELECT ensemble_id, count(row_id) AS n_test, count(*) FILTER (2 * votes = n_trees) AS n_tied,
       avg(((2 * votes > n_trees)::INT = label)::INT) AS accuracy_tie_zero,
       avg(((2 * votes >= n_trees)::INT = label)::INT) AS accuracy_tie_one,
       count(*) FILTER ((2 * votes > n_trees) <> (mean >= 0.5)) AS n_mean_differs
FROM (SELECT DISTINCT ensemble_id FROM trees) LEFT JOIN combined USING (ensemble_id) GROUP BY ALL
"""

MEMBER_DISAGREEMENT = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}, pairs AS (
    SELECT ensemble_id, a.model_no AS model_a, b.model_no AS model_b, a.position + 1 AS at_a, b.position + 1 AS at_b
    FROM trees a JOIN trees b USING (ensemble_id) WHERE a.model_no < b.model_no
), compared AS (
    SELECT ensemble_id, model_a, model_b, label,
           (probs[at_a] >= 0.5)::INT AS vote_a, (probs[at_b] >= 0.5)::INT AS vote_b
    FROM pairs LEFT JOIN combined USING (ensemble_id)
)
SELECT ensemble_id, model_a, model_b, count(label) AS n_test, count(*) FILTER (vote_a <> vote_b) AS n_differ,
       count(*) FILTER (vote_a <> label AND vote_b <> label) AS n_both_wrong,
       n_differ / nullif(n_test, 0) AS disagreement
FROM compared GROUP BY ensemble_id, model_a, model_b
"""

GREEDY_MEMBER_SELECTION = f"""
WITH RECURSIVE {TEST_ROW_TRAVERSAL}, steps AS (
    SELECT DISTINCT ensemble_id, []::BIGINT[] AS chosen, NULL::INT AS added, NULL::BIGINT AS n_correct FROM trees
    UNION ALL
    SELECT ensemble_id, tried, model_no, count(*) FILTER (is_right) AS n_right
    FROM (
        SELECT ensemble_id, model_no, tried,
               (2 * len(list_filter(tried, lambda i: probs[i] >= 0.5)) >= len(tried))::INT = label AS is_right
        FROM (
            SELECT ensemble_id, model_no, list_append(chosen, position + 1) AS tried
            FROM steps JOIN trees USING (ensemble_id)
            WHERE len(chosen) < 10 AND NOT list_contains(chosen, position + 1)
        ) LEFT JOIN combined USING (ensemble_id)
    ) GROUP BY ensemble_id, tried, model_no
    QUALIFY row_number() OVER (PARTITION BY ensemble_id ORDER BY n_right DESC, model_no) = 1
)
SELECT ensemble_id, len(chosen)::INT AS step, added AS model_no, n_correct FROM steps WHERE step > 0
"""
