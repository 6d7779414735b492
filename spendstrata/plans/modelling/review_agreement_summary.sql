SELECT k, count(*) AS n_pairs, avg(ari) AS mean_ari, median(ari) AS median_ari, stddev_samp(ari) AS std_ari,
       min(ari) AS min_ari, max(ari) AS max_ari, quantile_cont(ari, 0.25) AS p25_ari,
       quantile_cont(ari, 0.75) AS p75_ari, avg((ari >= 0.75)::INT) AS pass_rate, mean_ari >= 0.75 AS is_stable
FROM review_agreement
GROUP BY k
