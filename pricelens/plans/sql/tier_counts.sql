-- uses: aff
SELECT affordability_tier, count(*) AS rows FROM aff WHERE affordability_tier IS NOT NULL GROUP BY 1
