WITH spans AS (
    SELECT stage, feature, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS low, max(value) + pad AS high
    FROM staged_spend
    WHERE stage <> 'scaled'
    GROUP BY stage, feature
), bins AS (
    SELECT stage, feature, bin::INT AS bin, low + (high - low) * bin / 30 AS lower_edge,
           if(bin = 29, high, low + (high - low) * (bin + 1) / 30) AS upper_edge
    FROM spans, range(30) numbers(bin)
)
SELECT bins.*, count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = 29)) AS n_accounts
FROM bins JOIN staged_spend USING (stage, feature)
GROUP BY ALL
