WITH scaled_spend AS (SELECT account_id, feature, value AS z FROM staged_spend WHERE stage = 'scaled'),
scaled_fences AS (
    SELECT feature, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM scaled_spend
    GROUP BY feature
)
SELECT account_id, feature, spend, z, if(z < low, 'low', 'high') AS side, if(z < low, low, high) AS fence,
       spend < lower_bound OR spend > upper_bound AS is_raw_outlier
FROM scaled_spend
JOIN valid_spend USING (account_id, feature)
JOIN scaled_fences USING (feature)
JOIN fences USING (feature)
WHERE z < low OR z > high
