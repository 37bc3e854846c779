-- uses: aff
SELECT platform, median(hours_to_afford) AS median_hours FROM aff GROUP BY platform
