"""DuckDB SQL equivalents of the queries in `spinney.plans.ingest`."""

from spinney.plans.shared_sql import IS_USABLE, PARSED_LINES, usable_rows_sql

CSV_TO_TRAIN_TEST = f"""
WITH {PARSED_LINES}
SELECT row_idx, file_name, line_no, if(row_idx < total - total // 10, 'train', 'test') AS side, label, features
FROM valid_lines
"""

SCALING_SUBSETS = f"""
WITH {PARSED_LINES}, members AS (SELECT *, unnest([1, 3, 6]) AS elevenths FROM valid_lines)
SELECT elevenths, row_idx, file_name, line_no, if(row_idx < size - size // 10, 'train', 'test') AS side, label
FROM (SELECT *, total * elevenths // 11 AS size FROM members) WHERE row_idx < size
"""

CSV_LINE_VALIDATION = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no,
       CASE n_fields WHEN 0 THEN 'blank' WHEN 29 THEN 'not_a_number' ELSE 'field_count' END AS reason,
       n_fields::INT AS n_fields,
       if(n_fields = 29, list_position(list_transform(numbers, lambda x: x IS NULL), true), NULL) AS bad_field
FROM parsed ANTI JOIN valid_lines USING (file_name, line_no)
"""

LABELLED_ROWS_LOAD = f"""
SELECT 'train' AS side, * FROM ({usable_rows_sql("train_rows")})
UNION ALL
SELECT 'test' AS side, * FROM ({usable_rows_sql("test_rows")})
"""

SOURCE_FILE_COUNTS = f"""
SELECT side, coalesce(source_file, '') AS source_file, count(*) AS n_rows,
       count(*) FILTER ({IS_USABLE}) AS n_usable,
       count(*) FILTER ({IS_USABLE} AND trunc(label) = 1) AS n_positive,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT 'train' AS side, * FROM train_rows UNION ALL BY NAME SELECT 'test' AS side, * FROM test_rows)
GROUP BY 1, 2
"""
