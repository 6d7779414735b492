WITH boxes AS (
    SELECT stage, feature, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM staged_spend
    WHERE stage <> 'log'
    GROUP BY stage, feature
)
SELECT stage, feature, q1, median, q3,
       min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
       max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM boxes JOIN staged_spend USING (stage, feature)
GROUP BY stage, feature, q1, median, q3
