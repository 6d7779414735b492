WITH binned AS (
    SELECT *, if(low = high, 15, least(30 * (spend::BIGINT - low) // (high - low), 29))::INT AS bin
    FROM (SELECT *, min(spend) OVER (PARTITION BY feature) AS low, max(spend) OVER (PARTITION BY feature) AS high
          FROM valid_spend)
    JOIN channels USING (channel_code)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.channel_name, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS n_accounts
FROM binned a JOIN binned b ON a.account_id = b.account_id AND a.feature_no <= b.feature_no
GROUP BY ALL
