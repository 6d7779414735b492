SELECT k, segment, regions.region_code, count(*) FILTER (members.region_code = regions.region_code) AS n_accounts,
       round_even(1000 * n_accounts / count(*), 0) / 10 AS row_pct
FROM members JOIN (SELECT DISTINCT k, region_code FROM members) regions USING (k)
GROUP BY k, segment, regions.region_code
