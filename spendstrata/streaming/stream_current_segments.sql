SELECT segment, count(*) AS n_accounts, count(*) FILTER (is_restated) AS n_restated,
       sum(spends[1])::BIGINT AS fresh, sum(spends[2])::BIGINT AS milk, sum(spends[3])::BIGINT AS grocery,
       sum(spends[4])::BIGINT AS frozen, sum(spends[5])::BIGINT AS detergents_paper,
       sum(spends[6])::BIGINT AS delicassen
FROM (SELECT spends, false AS is_restated FROM valid ANTI JOIN latest_changes USING (account_id)
      UNION ALL SELECT spends, true FROM latest_changes WHERE NOT is_closed)
JOIN nearest_basket USING (spends)
GROUP BY segment
