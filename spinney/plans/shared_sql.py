"""Shared DuckDB SQL fragments and CTEs used by the queries in the ``*_sql`` modules."""

from spinney.sources.tables import feature_names

_FEATURES_EXPR = f"[{', '.join(feature_names())}]"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

HAS_FINITE_FEATURES = " AND ".join(f"isfinite({name})" for name in feature_names())
IS_USABLE = f"trunc(label) IN (0, 1) AND {HAS_FINITE_FEATURES}"

# Compute the split gain as a single quotient of exact integers so that equal gains compare equal.
GINI_GAIN = """(2 * (positive_left::HUGEINT * n_rows - n_positive::HUGEINT * n_left) ** 2
    / nullif(n_rows::HUGEINT * n_left * (n_rows - n_left), 0))"""


def parse_decimal_sql(text_expr: str) -> str:
    """Return SQL that parses a finite ASCII decimal as a DOUBLE, or yields NULL for any other input."""
    cast_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, {_DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def usable_rows_sql(table: str) -> str:
    return f"SELECT row_id, trunc(label)::INT AS label, {_FEATURES_EXPR} AS features FROM {table} WHERE {IS_USABLE}"


RANKED_TRAIN_ROWS = f"""ranked AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_idx FROM ({usable_rows_sql("train_rows")})
)"""

PARSED_LINES = f"""fields AS (
    SELECT file_name, line_no, CASE WHEN trim(line, ' ') <> '' THEN string_split(line, ',') ELSE [] END AS fields
    FROM csv_lines
), parsed AS (
    SELECT file_name, line_no, len(fields) AS n_fields,
           list_transform(fields, lambda field: {parse_decimal_sql("trim(field, ' ')")}) AS numbers
    FROM fields
), valid_lines AS (
    SELECT row_number() OVER (ORDER BY encode(file_name), line_no) - 1 AS row_idx, count(*) OVER () AS total,
           file_name, line_no, numbers[1] AS label, numbers[2:] AS features
    FROM parsed WHERE n_fields = 29 AND list_count(numbers) = 29
)"""

TREES = """trees AS (
    SELECT ensemble_id, model_no,
           row_number() OVER (PARTITION BY ensemble_id ORDER BY model_no) - 1 AS position,
           count(*) OVER (PARTITION BY ensemble_id) AS n_trees
    FROM tree_nodes WHERE node_no = 1
)"""


def tree_traversal_sql(rows_sql: str, join_condition: str = "true") -> str:
    """Return the traversal CTEs, including ``visits`` (a row's path through a tree) and ``answers`` (its last node)."""
    return f"""{TREES}, walkers AS ({rows_sql}), visits AS (
    SELECT ensemble_id, model_no, row_id, 1::BIGINT AS node_no FROM trees JOIN walkers ON {join_condition}
    UNION ALL
    SELECT v.ensemble_id, v.model_no, v.row_id, child.node_no
    FROM (
        SELECT ensemble_id, model_no, row_id, 2 * node_no + (features[feature] > threshold)::INT AS node_no
        FROM visits JOIN tree_nodes USING (ensemble_id, model_no, node_no) JOIN walkers USING (row_id)
    ) v JOIN tree_nodes child USING (ensemble_id, model_no, node_no)
), answers AS (
    SELECT ensemble_id, model_no, position, row_id, label, node_no, prob, (prob >= 0.5)::INT AS vote
    FROM (SELECT ensemble_id, model_no, row_id, max(node_no) AS node_no FROM visits GROUP BY ALL)
    JOIN tree_nodes USING (ensemble_id, model_no, node_no)
    JOIN trees USING (ensemble_id, model_no) JOIN walkers USING (row_id)
), combined AS (
    SELECT ensemble_id, row_id, label, count(*) AS n_trees, sum(vote)::INT AS votes,
           list(prob ORDER BY model_no) AS probs,
           list_reduce(list(prob ORDER BY model_no), lambda a, b: a + b) / count(*) AS mean
    FROM answers GROUP BY ensemble_id, row_id, label
)"""


TEST_ROW_TRAVERSAL = tree_traversal_sql(usable_rows_sql("test_rows"))
UNLABELLED_ROW_TRAVERSAL = tree_traversal_sql(
    f"SELECT row_id, 0 AS label, {_FEATURES_EXPR} AS features FROM test_rows WHERE {HAS_FINITE_FEATURES}"
)


def quality(scored_table: str, group_keys: str) -> str:
    """Return the ``quality`` CTE, which computes accuracy and rank-sum AUC for each group in ``scored_table``."""
    return f"""quality AS (
    SELECT {group_keys}, count(*) AS n_test, count(*) FILTER ((score >= 0.5)::INT = label) AS n_correct,
           sum(label * twice_rank) - sum(label) * (sum(label) + 1) AS half_wins,
           2 * sum(label) * sum(1 - label) AS half_pairs,
           n_correct / n_test AS accuracy, half_wins / nullif(half_pairs, 0) AS auc
    FROM (
        SELECT *, rank() OVER by_score + count(*) OVER by_score AS twice_rank
        FROM {scored_table} WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score)
    ) GROUP BY {group_keys}
)"""


VALID_PREDICTIONS = """delivered AS (SELECT DISTINCT * FROM predictions),
valid AS (SELECT * FROM delivered WHERE score BETWEEN 0 AND 1 AND label IN (0, 1))"""


def token(key: str) -> str:
    return f"list_filter(string_split(line, ' '), lambda t: starts_with(t, '{key}='))[-1][{len(key) + 2}:]"


def integer_token_sql(key: str) -> str:
    return f"CASE WHEN regexp_full_match({token(key)}, '[0-9]{{1,18}}') THEN TRY_CAST({token(key)} AS BIGINT) END"


def decimal_token_sql(key: str) -> str:
    return parse_decimal_sql(token(key))


LOG_RECORDS = f"""records AS (
    SELECT run_id, line_no, split_part(line, ' ', 1) AS kind,
           {token("label")} AS label, {token("model")} AS model, {token("mode")} AS mode,
           {token("sampling")} AS sampling, {token("aggregation")} AS aggregation,
           {integer_token_sql("numModels")} AS num_models, {integer_token_sql("maxDepth")} AS max_depth,
           {integer_token_sql("maxNodes")} AS max_nodes, {integer_token_sql("sweepSize")} AS sweep_size,
           {integer_token_sql("trainRows")} AS n_train, {integer_token_sql("totalRows")} AS total_rows,
           coalesce({integer_token_sql("testRows")}, {integer_token_sql("testCount")}) AS n_test,
           {integer_token_sql("totalTrained")} AS total_trained, {decimal_token_sql("fraction")} AS fraction,
           {decimal_token_sql("accuracy")} AS accuracy, {decimal_token_sql("auc")} AS auc,
           {decimal_token_sql("elapsedSeconds")} AS seconds, {decimal_token_sql("trainSeconds")} AS train_seconds
    FROM (SELECT DISTINCT * FROM log_lines) WHERE regexp_matches(line, '^(RESULT|SCALING|CHECK) ')
), results AS (
    SELECT * REPLACE (coalesce(aggregation, 'MajorityVote') AS aggregation) FROM records
    WHERE kind = 'RESULT' AND auc IS NOT NULL AND num_models IS NOT NULL AND max_depth IS NOT NULL
      AND max_nodes IS NOT NULL AND sampling IS NOT NULL
)"""

CONFIGURATION_COLUMNS = "num_models, max_depth, max_nodes, sampling, aggregation"
