-- uses: aff
SELECT CAST(row_number() OVER (ORDER BY median_hours, region, platform) AS INTEGER) AS rank, region, platform, median_hours
FROM (SELECT region, platform, median(hours_to_afford) AS median_hours FROM aff GROUP BY region, platform)
ORDER BY median_hours, region, platform LIMIT 40
