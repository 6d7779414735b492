WITH centroids AS (
    SELECT k, segment, [avg(z[1]), avg(z[2]), avg(z[3]), avg(z[4]), avg(z[5]), avg(z[6])] AS centre
    FROM members JOIN scaled USING (account_id)
    GROUP BY k, segment
)
SELECT k, account_id, segment, list_distance(z, centre) AS distance
FROM (SELECT * FROM scaled, centroids) ANTI JOIN members USING (k, account_id)
QUALIFY row_number() OVER (PARTITION BY k, account_id ORDER BY distance, segment) = 1
