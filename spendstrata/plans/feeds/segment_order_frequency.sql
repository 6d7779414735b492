SELECT k, segment, count(*) AS n_accounts, sum(own_lines)::BIGINT AS n_lines, avg(order_days) AS mean_order_days,
       median(order_days) AS median_order_days, first(account_id ORDER BY own_lines DESC, account_id) AS top_account_id,
       max(own_lines) / sum(own_lines) AS top_line_share
FROM (SELECT account_id, count(*) AS own_lines, count(DISTINCT invoiced_at::DATE) FILTER (amount_cents > 0) AS order_days
      FROM usable_lines
      GROUP BY account_id)
JOIN labels_by_k USING (account_id)
WHERE segment IS NOT NULL
GROUP BY k, segment
