SELECT booked_at::DATE AS booked_date, count(*) AS n_lines, sum(deliveries - 1)::BIGINT AS n_duplicates,
       count(*) FILTER (account_id IS NULL OR category IS NULL OR amount_cents IS NULL OR invoiced_at IS NULL)
           AS n_missing,
       count(category) - count(feature) AS n_unknown_category,
       count(*) FILTER (amount_cents < 0) AS n_negative, count(*) FILTER (amount_cents = 0) AS n_zero,
       count(*) FILTER (booked_at > invoiced_at + INTERVAL 168 HOUR) AS n_late,
       if(greatest(n_duplicates, n_missing, n_negative, n_zero) > 0, 'WARNING', 'OK') AS status
FROM (SELECT *, count(*) AS deliveries FROM invoice_lines GROUP BY ALL)
LEFT JOIN features ON lower(trim(category, ' ')) = feature
GROUP BY booked_date
