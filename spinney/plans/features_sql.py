"""DuckDB SQL equivalents of the exact (non-approximate) queries in `spinney.plans.features`."""

from spinney.plans.shared_sql import GINI_GAIN, RANKED_TRAIN_ROWS

_BAGGED_VALUES = f"""{RANKED_TRAIN_ROWS}, cells AS (
    SELECT (row_idx % 10)::INT AS bag_id, label, unnest(range(1, 29))::INT AS feature, unnest(features) AS x
    FROM ranked
)"""

ROOT_CANDIDATES = f"""{_BAGGED_VALUES}, sides AS (
    SELECT DISTINCT bag_id, feature, x AS threshold,
           count(*) OVER whole AS n_rows, (sum(label) OVER whole)::BIGINT AS n_positive,
           count(*) OVER so_far AS n_left, (sum(label) OVER so_far)::BIGINT AS positive_left
    FROM cells
    WINDOW whole AS (PARTITION BY bag_id, feature), so_far AS (PARTITION BY bag_id, feature ORDER BY x)
), candidates AS (
    SELECT *, {GINI_GAIN} AS gain FROM sides WHERE n_left >= 5 AND n_rows - n_left >= 5 AND gain > 0
)"""

BAG_CLASS_HISTOGRAMS = f"""
WITH {_BAGGED_VALUES}, extremes AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM cells GROUP BY ALL)
SELECT bag_id, feature, if(hi = lo, 0, least(floor(32 * (x - lo) / (hi - lo)), 31))::INT AS bin,
       count(*) AS n_rows, sum(label)::BIGINT AS n_positive
FROM cells JOIN extremes USING (feature) GROUP BY ALL
"""

BEST_SPLIT_PER_FEATURE = f"""
WITH {ROOT_CANDIDATES}
SELECT bag_id, feature, threshold, gain, n_left, positive_left,
       n_rows - n_left AS n_right, n_positive - positive_left AS positive_right
FROM candidates
QUALIFY row_number() OVER (PARTITION BY bag_id, feature ORDER BY gain DESC, threshold) = 1
"""
