SELECT k, segment, row_number() OVER (PARTITION BY k, segment ORDER BY total_spend DESC, account_id)::INT AS spend_rank,
       account_id, total_spend,
       total_spend / nullif(sum(total_spend) OVER (PARTITION BY k, segment), 0) AS segment_share
FROM (SELECT *, list_sum(spends)::BIGINT AS total_spend FROM members)
QUALIFY spend_rank <= 100
