SELECT stage, feature, count(*) AS n_accounts, if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM staged_spend
WHERE stage <> 'raw'
GROUP BY stage, feature
