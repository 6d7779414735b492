SELECT account_id, invoice_year, n_lines, list_sum(cents)::BIGINT AS net_cents, segment
FROM account_years LEFT JOIN nearest_basket USING (spends)
