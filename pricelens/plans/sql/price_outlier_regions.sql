-- uses: aff
SELECT region, count(*) AS rows, count(*) FILTER (WHERE a.price < b.lower OR a.price > b.upper) AS outliers,
       round_even((count(*) FILTER (WHERE a.price < b.lower OR a.price > b.upper) / count(*)) * 10000, 0) / 10000 AS share
FROM aff AS a CROSS JOIN (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM aff)) AS b GROUP BY region
