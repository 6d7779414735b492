WITH day_orders AS (
    SELECT account_id, list(feature) AS held FROM usable_lines WHERE amount_cents > 0
    GROUP BY account_id, invoiced_at::DATE
)
SELECT k, segment, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_orders,
       count(*) FILTER (a.feature IN held) AS n_a, count(*) FILTER (b.feature IN held) AS n_b,
       count(*) FILTER (a.feature IN held AND b.feature IN held) AS n_both,
       count(DISTINCT account_id) FILTER (a.feature IN held AND b.feature IN held) AS n_accounts_both,
       n_both * n_orders / nullif(n_a * n_b, 0) AS lift
FROM day_orders JOIN labels_by_k USING (account_id), features a JOIN features b ON a.feature_no < b.feature_no
WHERE segment IS NOT NULL
GROUP BY k, segment, a.feature, b.feature
