"""DuckDB SQL equivalents of the fully specified trees in `spinney.plans.training`, unrolled level by level."""

from spinney.plans.shared_sql import GINI_GAIN, RANKED_TRAIN_ROWS


def _tree_level_sql(depth: int) -> str:
    return f"""splits{depth} AS MATERIALIZED (
    SELECT bag_id, node_no, feature, threshold, {GINI_GAIN} AS gain
    FROM (
        SELECT bag_id, node_no, feature, x AS threshold,
               sum(count(*)) OVER whole AS n_rows, sum(sum(label)) OVER whole AS n_positive,
               sum(count(*)) OVER so_far AS n_left, sum(sum(label)) OVER so_far AS positive_left
        FROM placed{depth} JOIN cells USING (row_id) GROUP BY bag_id, node_no, feature, x
        WINDOW whole AS (PARTITION BY bag_id, node_no, feature),
               so_far AS (PARTITION BY bag_id, node_no, feature ORDER BY x)
    )
    WHERE n_left >= 5 AND n_rows - n_left >= 5 AND gain > 0
    QUALIFY row_number() OVER (PARTITION BY bag_id, node_no ORDER BY gain DESC, feature, threshold) = 1
), placed{depth + 1} AS MATERIALIZED (
    SELECT row_id, label, bag_id, 2 * node_no + (x > threshold)::INT AS node_no
    FROM placed{depth} JOIN splits{depth} USING (bag_id, node_no) JOIN cells USING (row_id, feature)
)"""


def _full_trees_sql(num_models: int, max_depth: int) -> str:
    """Return the ``splits`` and ``nodes`` CTEs for trees trained on the values in ``cells`` with no leaf limit."""
    node_assignments_sql = " UNION ALL ".join(
        f"FROM placed{depth}" for depth in range(max_depth + 1)
    )
    return f"""placed0 AS (
    SELECT row_id, label, (row_idx % {num_models})::INT AS bag_id, 1::BIGINT AS node_no FROM ranked
), {", ".join(_tree_level_sql(depth) for depth in range(max_depth))},
splits AS ({" UNION ALL ".join(f"FROM splits{depth}" for depth in range(max_depth))}),
nodes AS (
    SELECT bag_id, node_no, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, avg(label) AS prob
    FROM ({node_assignments_sql}) GROUP BY ALL
)"""


_FEATURE_VALUES = "SELECT row_id, unnest(range(1, 29))::INT AS feature, unnest(features) AS x FROM ranked"

BINNED_DEPTH_LIMITED_TREES = f"""
WITH {RANKED_TRAIN_ROWS}, raw AS ({_FEATURE_VALUES}), places AS (
    SELECT unnest(list_transform(range(1, 32), lambda k: (total * k + 31) // 32)) AS place
    FROM (SELECT count(*) AS total FROM ranked)
), edges AS (
    SELECT DISTINCT feature, x AS edge
    FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS place FROM raw) JOIN places USING (place)
), cells AS MATERIALIZED (
    SELECT row_id, raw.feature, coalesce(edge, 'inf'::DOUBLE) AS x
    FROM raw ASOF LEFT JOIN edges ON raw.feature = edges.feature AND raw.x <= edges.edge
), {_full_trees_sql(num_models=10, max_depth=6)}
SELECT bag_id, node_no, feature, threshold, n_rows, n_positive, prob
FROM nodes LEFT JOIN splits USING (bag_id, node_no)
"""

BEST_FIRST_TREES = f"""
WITH RECURSIVE {RANKED_TRAIN_ROWS}, cells AS MATERIALIZED ({_FEATURE_VALUES}),
{_full_trees_sql(num_models=20, max_depth=5)}, growth AS (
    SELECT bag_id, [node_no] AS made FROM splits0
    UNION ALL
    SELECT bag_id, list_append(made, first(node_no ORDER BY gain DESC, node_no))
    FROM growth JOIN splits USING (bag_id)
    WHERE len(made) < 19 AND list_contains(made, node_no // 2) AND NOT list_contains(made, node_no)
    GROUP BY bag_id, made
), chosen AS (
    FROM splits SEMI JOIN (SELECT bag_id, made[-1] AS node_no FROM growth) USING (bag_id, node_no)
)
SELECT bag_id, node_no, feature, threshold, n_rows, n_positive, prob
FROM nodes LEFT JOIN chosen USING (bag_id, node_no)
WHERE node_no = 1 OR (bag_id, node_no // 2) IN (SELECT (bag_id, node_no) FROM chosen)
"""
