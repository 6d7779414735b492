SELECT month_start, feature, count(*) AS n_records, avg(z) AS mean_z, stddev_pop(z) AS std_z, min(z) AS min_z,
       max(z) AS max_z
FROM (SELECT date_trunc('month', effective_at)::DATE AS month_start, feature,
             (ln(1.0 + spends[feature_no]) - log_mean) / divisor AS z
      FROM usable_changes, scaler
      WHERE NOT is_closed)
GROUP BY month_start, feature
