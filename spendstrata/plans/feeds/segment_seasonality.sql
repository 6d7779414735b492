SELECT *, CASE WHEN sum(net_cents) OVER whole_year > 0 THEN 12 * net_cents / sum(net_cents) OVER whole_year END
              AS season_index
FROM (
    SELECT segment_k3 AS segment, feature, year(invoiced_at)::INT AS invoice_year,
           month(invoiced_at)::INT AS invoice_month, count(DISTINCT account_id) AS n_accounts,
           sum(amount_cents)::BIGINT AS net_cents
    FROM usable_lines JOIN account_segments USING (account_id)
    WHERE segment_k3 IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY segment, feature, invoice_year)
