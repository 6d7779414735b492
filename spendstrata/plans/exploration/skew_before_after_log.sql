WITH skews AS (
    SELECT stage, feature,
           CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skew
    FROM staged_spend
    GROUP BY stage, feature
)
SELECT feature, round_even(plain.skew, 2) AS skew_before, round_even(logged.skew, 2) AS skew_after,
       round_even(plain.skew - logged.skew, 2) AS improvement, abs(skew_after) > 1 AS still_skewed
FROM skews plain JOIN skews logged USING (feature)
WHERE plain.stage = 'raw' AND logged.stage = 'log'
