SELECT column_name, 'int' AS data_type, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
       n_distinct <= 1 AS is_constant
FROM raw_cells
GROUP BY column_name
