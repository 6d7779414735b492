WITH observed AS (
    SELECT invoice_year, feature, spends[feature_no] AS spend FROM account_years, features WHERE is_valid
), pooled AS (
    SELECT *, true AS is_new FROM observed
    UNION ALL SELECT invoice_year, feature, spend, false FROM valid_spend, (SELECT DISTINCT invoice_year FROM observed)
), compared AS (
    SELECT *, (ln(1 + spend) - log_mean) / divisor AS z,
           count_if(is_new) OVER up_to / count_if(is_new) OVER whole
           - count_if(NOT is_new) OVER up_to / count_if(NOT is_new) OVER whole AS difference
    FROM pooled JOIN scaler USING (feature)
    WINDOW whole AS (PARTITION BY invoice_year, feature), up_to AS (PARTITION BY invoice_year, feature ORDER BY spend)
)
SELECT invoice_year, feature, count(*) FILTER (is_new) AS n_accounts, avg(z) FILTER (is_new) AS mean_z,
       stddev_pop(z) FILTER (is_new) AS std_z, max(abs(difference)) AS ks_distance
FROM compared
GROUP BY invoice_year, feature
