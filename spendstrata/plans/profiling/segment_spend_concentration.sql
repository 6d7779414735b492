SELECT k, segment, n AS n_accounts,
       sum((n + 1 - 2 * place) * total) / nullif(n * sum(total), 0) AS gini,
       sum(least(greatest(n / 10 - (place - 1), 0), 1) * total) / nullif(sum(total), 0) AS top_share
FROM (SELECT k, segment, list_sum(spends) AS total, count(*) OVER (PARTITION BY k, segment) AS n,
             row_number() OVER (PARTITION BY k, segment ORDER BY list_sum(spends) DESC) AS place
      FROM members)
GROUP BY k, segment, n
