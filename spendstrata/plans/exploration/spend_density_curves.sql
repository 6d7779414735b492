WITH curves AS (
    SELECT stage, feature, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM staged_spend
    WHERE stage <> 'scaled'
    GROUP BY stage, feature
    HAVING low < high
), grid AS (
    SELECT stage, feature, point_no::INT AS point_no, low + (high - low) * point_no / 199 AS x, bandwidth
    FROM curves, range(200) numbers(point_no)
), densities AS (
    SELECT grid.*, avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN staged_spend USING (stage, feature)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-100, 0, density) AS density) FROM densities
