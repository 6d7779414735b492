WITH cells AS (
    SELECT k, segment, channel_name, count(*) FILTER (m.channel_code = c.channel_code) AS n_accounts,
           round_even(1000 * n_accounts / count(*), 0) / 10 AS row_pct
    FROM members m, channels c
    WHERE m.channel_code IN (1, 2)
    GROUP BY k, segment, channel_name
)
SELECT *, bool_and(majority_pct > 70) OVER (PARTITION BY k) AS is_aligned
FROM (SELECT *, max(row_pct) OVER (PARTITION BY k, segment) AS majority_pct FROM cells)
