SELECT k, count(*) AS n_valid, count(segment) AS n_labelled, count(l.account_id) - count(segment) AS n_undecided,
       count(*) - count(l.account_id) AS n_absent, any_value(n_given) - count(segment) AS n_orphans,
       count(DISTINCT segment) AS n_segments,
       n_segments = k AND min(segment) = 0 AND max(segment) = k - 1 AS labels_complete,
       n_undecided + n_absent + n_orphans = 0 AS is_aligned
FROM (SELECT * FROM valid, (SELECT k, count(segment) AS n_given FROM labels_by_k GROUP BY k))
LEFT JOIN labels_by_k l USING (account_id, k)
GROUP BY k
