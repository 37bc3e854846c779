-- uses: aff
SELECT region, platform, arg_min(offer_id, (offer_id, country_code)) AS offer_id,
       arg_min(plan_type, (offer_id, country_code)) AS plan_type,
       arg_min(price, (offer_id, country_code)) AS price,
       arg_min(hours_to_afford, (offer_id, country_code)) AS hours_to_afford
FROM aff GROUP BY region, platform
