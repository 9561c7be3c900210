"""DuckDB reference SQL for the queries in `spinney.plans.bags` that do not use random sampling."""

from spinney.plans.shared_sql import RANKED_TRAIN_ROWS

DISJOINT_BAGS = f"""
WITH {RANKED_TRAIN_ROWS}
SELECT row_id, row_idx, (row_idx % 10)::INT AS bag_id, label FROM ranked
"""

DISJOINT_BAG_SIZES = f"""
WITH {RANKED_TRAIN_ROWS},
bags AS (SELECT num_models, unnest(range(num_models))::INT AS bag_id FROM unnest([10, 20, 40, 80]) t(num_models)),
dealt AS (SELECT *, row_idx % num_models AS bag_id FROM (SELECT *, unnest([10, 20, 40, 80]) AS num_models FROM ranked))
SELECT num_models, bags.bag_id, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       avg(label) AS positive_share
FROM bags LEFT JOIN dealt USING (num_models, bag_id) GROUP BY ALL
"""
