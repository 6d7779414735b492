SELECT account_id, k, segment, list_distance(z, centre) AS distance
FROM scaled, baskets
QUALIFY row_number() OVER (PARTITION BY account_id, k ORDER BY distance, segment) = 1
