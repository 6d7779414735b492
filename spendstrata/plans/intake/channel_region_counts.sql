SELECT column_name, value AS code, channel_name AS code_name, count(*) AS n_accounts,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS count_rank
FROM raw_cells LEFT JOIN channels ON column_name = 'channel_code' AND value = channel_code
WHERE column_no <= 2 AND value IS NOT NULL
GROUP BY column_name, value, channel_name
