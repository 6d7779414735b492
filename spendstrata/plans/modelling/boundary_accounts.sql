SELECT k, account_id, segment, lead(segment) OVER nearest_first AS second_segment,
       distance, lead(distance) OVER nearest_first AS second_distance
FROM (SELECT k, account_id, segment, list_distance(z, centre) AS distance FROM scaled, baskets)
WINDOW nearest_first AS (PARTITION BY k, account_id ORDER BY distance, segment)
QUALIFY row_number() OVER nearest_first = 1 AND distance >= 0.9 * second_distance
