SELECT c_custkey, c_mktsegment, r_name,
       coalesce(sum(amount) FILTER (p_type = 'ECONOMY'), 0)::DOUBLE AS economy,
       coalesce(sum(amount) FILTER (p_type = 'LARGE'), 0)::DOUBLE AS large,
       coalesce(sum(amount) FILTER (p_type = 'MEDIUM'), 0)::DOUBLE AS medium,
       coalesce(sum(amount) FILTER (p_type = 'PROMO'), 0)::DOUBLE AS promo,
       coalesce(sum(amount) FILTER (p_type = 'SMALL'), 0)::DOUBLE AS small,
       coalesce(sum(amount) FILTER (p_type = 'STANDARD'), 0)::DOUBLE AS standard
FROM (SELECT *, try_cast(l_extendedprice::VARCHAR AS DECIMAL(20, 2))
                * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(12, 2))) AS amount
      FROM lineitem)
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
GROUP BY c_custkey, c_mktsegment, r_name
