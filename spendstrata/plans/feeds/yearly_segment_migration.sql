WITH placed AS (
    SELECT account_id, invoice_year, segment
    FROM (SELECT account_id, 2023 AS invoice_year, spends FROM valid
          UNION ALL SELECT account_id, invoice_year, spends FROM account_years WHERE is_valid AND invoice_year > 2023)
    JOIN nearest_basket USING (spends)
)
SELECT later.invoice_year AS to_year, earlier.segment AS from_segment, later.segment AS to_segment,
       count(*) AS n_accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY later.invoice_year, earlier.segment) AS from_share
FROM placed earlier
JOIN placed later ON later.account_id = earlier.account_id AND later.invoice_year = earlier.invoice_year + 1
GROUP BY later.invoice_year, earlier.segment, later.segment
