-- uses: aff
WITH v AS (SELECT price, hourly_wage_usd, hours_to_afford FROM aff),
pairs AS (
  SELECT x, y, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN CASE WHEN x = y THEN 1.0 ELSE round_even((c / (sx * sy)) * 10000, 0) / 10000 END END AS r
  FROM (
    SELECT 'price' AS x, 'hourly_wage_usd' AS y, covar_samp(price, hourly_wage_usd) AS c, stddev_samp(price) AS sx, stddev_samp(hourly_wage_usd) AS sy, count(*) AS n FROM v
    UNION ALL SELECT 'price', 'hours_to_afford', covar_samp(price, hours_to_afford), stddev_samp(price), stddev_samp(hours_to_afford), count(*) FROM v
    UNION ALL SELECT 'hourly_wage_usd', 'hours_to_afford', covar_samp(hourly_wage_usd, hours_to_afford), stddev_samp(hourly_wage_usd), stddev_samp(hours_to_afford), count(*) FROM v
    UNION ALL SELECT 'price', 'price', 1, stddev_samp(price), stddev_samp(price), count(*) FROM v
    UNION ALL SELECT 'hourly_wage_usd', 'hourly_wage_usd', 1, stddev_samp(hourly_wage_usd), stddev_samp(hourly_wage_usd), count(*) FROM v
    UNION ALL SELECT 'hours_to_afford', 'hours_to_afford', 1, stddev_samp(hours_to_afford), stddev_samp(hours_to_afford), count(*) FROM v))
SELECT x, y, r FROM pairs UNION ALL SELECT y, x, r FROM pairs WHERE x <> y
