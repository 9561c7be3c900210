"""DuckDB reference SQL for the fully specified decision stump experiment in `spinney.plans.experiments`."""

from spinney.plans.features_sql import ROOT_CANDIDATES
from spinney.plans.shared_sql import quality, usable_rows_sql

STUMP_ENSEMBLE_EXPERIMENT = f"""
WITH {ROOT_CANDIDATES}, test AS ({usable_rows_sql("test_rows")}), stumps AS (
    SELECT bag_id, feature, threshold, share,
           positive_left / n_left AS left_share, (n_positive - positive_left) / (n_rows - n_left) AS right_share
    FROM (SELECT row_idx % 10 AS bag_id, sum(label) / count(*) AS share FROM ranked GROUP BY ALL)
    LEFT JOIN candidates USING (bag_id)
    QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY gain DESC, feature, threshold) = 1
), answers AS (
    SELECT label, list_transform(ensemble, lambda s: CASE
        WHEN s.feature IS NULL THEN s.share
        WHEN features[s.feature] <= s.threshold THEN s.left_share ELSE s.right_share END) AS probs
    FROM (SELECT *, (SELECT list(stumps ORDER BY bag_id) FROM stumps) AS ensemble FROM test)
    WHERE ensemble IS NOT NULL
), scored AS (
    SELECT 'MajorityVote' AS aggregation, label, len(list_filter(probs, lambda p: p >= 0.5)) / len(probs) AS score
    FROM answers
    UNION ALL
    SELECT 'MeanProbability', label, list_reduce(probs, lambda a, b: a + b) / len(probs) FROM answers
), {quality("scored", "aggregation")}
SELECT aggregation, (SELECT count(*) FROM test) AS n_test, accuracy, auc
FROM unnest(['MajorityVote', 'MeanProbability']) t(aggregation) LEFT JOIN quality USING (aggregation)
"""
