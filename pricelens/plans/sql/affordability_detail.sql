-- uses: aff
SELECT platform, CAST(rank AS INTEGER) AS rank, region, plan_type, price, hourly_wage_usd, hours_to_afford, affordability_tier
FROM (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY hours_to_afford, offer_id, country_code) AS rank FROM aff)
WHERE rank <= 30
