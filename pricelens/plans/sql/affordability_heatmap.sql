-- uses: aff
SELECT m.region, m.platform, m.median_hours, s.score
FROM (SELECT region, platform, median(hours_to_afford) AS median_hours FROM aff GROUP BY region, platform) AS m
JOIN (SELECT region, avg(median_hours) AS score
      FROM (SELECT region, platform, median(hours_to_afford) AS median_hours FROM aff GROUP BY region, platform)
      GROUP BY region ORDER BY score, region LIMIT 50) AS s ON s.region = m.region
