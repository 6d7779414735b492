WITH records AS (
    SELECT account_id, effective_at, restatement_id, is_closed, spends FROM usable_changes
    UNION ALL SELECT account_id, TIMESTAMP '-infinity', 0, false, spends FROM valid
),
credited AS (
    SELECT l.*, is_closed, spends
    FROM usable_lines l LEFT JOIN records r ON l.account_id = r.account_id AND effective_at <= invoiced_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY effective_at DESC, restatement_id DESC) = 1
)
SELECT date_trunc('month', invoiced_at)::DATE AS month_start,
       CASE WHEN is_closed THEN 'closed' WHEN NOT is_closed THEN 'active' ELSE 'unknown' END AS status,
       if(NOT is_closed, nearest_basket.segment, -1) AS segment,
       count(*) AS n_lines, count(DISTINCT account_id) AS n_accounts, sum(amount_cents)::BIGINT AS net_cents
FROM credited LEFT JOIN nearest_basket USING (spends)
GROUP BY 1, 2, 3
