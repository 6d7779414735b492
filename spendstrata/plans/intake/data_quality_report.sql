SELECT *, if(missing_total + duplicate_rows + negative_spend_total + zero_spend_total = 0 AND constant_columns = '',
             'OK', 'WARNING') AS status
FROM (
    SELECT (SELECT count(*) FROM account_spend) AS n_rows,
           (SELECT count(*) FROM raw_cells WHERE value IS NULL) AS missing_total,
           (SELECT count(*) FROM account_spend)
               - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (account_id) FROM account_spend)) AS duplicate_rows,
           (SELECT count(*) FROM raw_cells WHERE column_no > 2 AND value < 0) AS negative_spend_total,
           (SELECT count(*) FROM raw_cells WHERE column_no > 2 AND value = 0) AS zero_spend_total,
           (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no), '')
            FROM (SELECT column_name, column_no FROM raw_cells GROUP BY ALL HAVING count(DISTINCT value) <= 1))
               AS constant_columns
)
