SELECT * FROM (
    SELECT feature, count(*) AS n_accounts, avg(spend) AS mean, stddev_samp(spend) AS std, min(spend) AS min_value,
           median(spend) AS median, max(spend) AS max_value
    FROM valid_spend
    GROUP BY feature
) LEFT JOIN (
    SELECT feature_a AS feature, feature_b AS closest_feature, r AS closest_r
    FROM correlations
    WHERE r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature_a ORDER BY round(abs(r), 12) DESC, no_b) = 1
) USING (feature)
