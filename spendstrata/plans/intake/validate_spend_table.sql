SELECT account_id,
       CASE WHEN missing_columns || negative_columns <> '' THEN 'rejected'
            WHEN zero_columns <> '' THEN 'warning' ELSE 'ok' END AS status,
       missing_columns, negative_columns, zero_columns
FROM (
    SELECT account_id,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (value IS NULL), '') AS missing_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (column_no > 2 AND value < 0), '')
               AS negative_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (column_no > 2 AND value = 0), '')
               AS zero_columns
    FROM raw_cells
    GROUP BY account_id
)
