-- uses: aff
SELECT region, platform, round_even((median(hours_to_afford)) * 100, 0) / 100 AS median_hours FROM aff GROUP BY region, platform
