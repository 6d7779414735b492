WITH outside AS (
    SELECT account_id, feature FROM valid_spend JOIN fences USING (feature)
    WHERE spend < lower_bound OR spend > upper_bound
)
SELECT feature, q1, q3, q3 - q1 AS iqr, lower_bound, upper_bound, count(account_id) AS n_outliers,
       round_even(1000 * count(account_id) / n_accounts, 0) / 10 AS pct_outliers,
       (SELECT count(DISTINCT account_id) FROM outside) AS n_accounts_flagged
FROM fences LEFT JOIN outside USING (feature)
GROUP BY feature, n_accounts, q1, q3, lower_bound, upper_bound
