"""DuckDB reference queries for the final results of `spinney.streaming.rows`."""

from spinney.plans.shared_sql import (
    GINI_GAIN,
    PARSED_LINES,
    UNLABELLED_ROW_TRAVERSAL,
    usable_rows_sql,
)

STREAM_CSV_INGEST = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, label, features FROM valid_lines
"""

STREAM_ENSEMBLE_SCORING = f"""
WITH RECURSIVE {UNLABELLED_ROW_TRAVERSAL}
SELECT ensemble_id, row_id, votes / n_trees AS vote_score, (vote_score > 0.5)::INT AS vote_label,
       mean AS mean_score, (mean >= 0.5)::INT AS mean_label
FROM combined
"""

STREAM_BAG_STUMPS = f"""
WITH bagged AS (SELECT *, ((row_id % 10 + 10) % 10)::INT AS bag_id FROM ({usable_rows_sql("train_rows")})),
bags AS (SELECT bag_id, count(*) AS n_rows, sum(label)::BIGINT AS n_positive FROM bagged GROUP BY ALL),
cells AS (SELECT bag_id, label, unnest(range(1, 29))::INT AS feature, unnest(features) AS x FROM bagged),
sides AS (
    SELECT bag_id, feature, threshold, count(*) AS n_left, sum(label)::BIGINT AS positive_left
    FROM (SELECT *, unnest(range(-32, 33)) / 8 AS threshold FROM cells) WHERE x <= threshold GROUP BY ALL
), best AS (
    SELECT sides.* FROM sides JOIN bags USING (bag_id) WHERE n_left >= 5 AND n_rows - n_left >= 5 AND {GINI_GAIN} > 0
    QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY {GINI_GAIN} DESC, feature, threshold) = 1
)
SELECT * FROM bags LEFT JOIN best USING (bag_id)
"""
