-- uses: games
WITH f AS (SELECT original_price, CASE WHEN regexp_matches(coalesce(title, ''), '[0-9]') THEN 'Yes' ELSE 'No' END AS num,
                  CASE WHEN contains(coalesce(title, ''), ':') THEN 'Yes' ELSE 'No' END AS col
           FROM games WHERE original_price > 0),
l AS (SELECT 'has_number' AS pattern, num AS value, original_price FROM f
      UNION ALL SELECT 'has_colon', col, original_price FROM f),
g AS (SELECT * FROM (VALUES ('has_number', 'Yes'), ('has_number', 'No'), ('has_colon', 'Yes'), ('has_colon', 'No')) AS t(pattern, value))
SELECT g.pattern, g.value, count(l.original_price) AS count, round_even((avg(CAST(l.original_price AS DECIMAL(18,2)))) * 1000, 0) / 1000 AS mean,
       round_even((median(l.original_price)) * 1000, 0) / 1000 AS median, round_even((stddev_samp(l.original_price)) * 1000, 0) / 1000 AS std
FROM g LEFT JOIN l ON l.pattern = g.pattern AND l.value = g.value GROUP BY g.pattern, g.value
