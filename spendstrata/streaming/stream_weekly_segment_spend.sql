SELECT date_trunc('week', invoiced_at)::DATE AS week_start, segment_k3 AS segment, feature,
       count(*) FILTER (NOT is_late) AS n_lines, sum(if(is_late, 0, amount_cents))::BIGINT AS net_cents,
       count(*) FILTER (is_late) AS n_late_lines, sum(if(is_late, amount_cents, 0))::BIGINT AS late_cents
FROM (SELECT *, booked_at > invoiced_at + INTERVAL 168 HOUR AS is_late FROM usable_lines)
JOIN account_segments USING (account_id)
WHERE segment_k3 IS NOT NULL
GROUP BY ALL
