-- uses: aff
SELECT offer_id, country_code, hours_to_afford, affordability_tier FROM aff
