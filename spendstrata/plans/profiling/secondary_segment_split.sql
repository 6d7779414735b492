SELECT segment_k2, segment_k3, count(*) AS n_accounts,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct_of_all,
       round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY segment_k2), 0) / 10 AS pct_of_primary,
       round_even(10 * sum(fresh) / count(*), 0) / 10 AS fresh,
       round_even(10 * sum(milk) / count(*), 0) / 10 AS milk,
       round_even(10 * sum(grocery) / count(*), 0) / 10 AS grocery,
       round_even(10 * sum(frozen) / count(*), 0) / 10 AS frozen,
       round_even(10 * sum(detergents_paper) / count(*), 0) / 10 AS detergents_paper,
       round_even(10 * sum(delicassen) / count(*), 0) / 10 AS delicassen
FROM valid JOIN account_segments USING (account_id)
WHERE segment_k2 IS NOT NULL AND segment_k3 IS NOT NULL
GROUP BY segment_k2, segment_k3
