-- uses: payoff
SELECT CAST(row_number() OVER (ORDER BY work_hours_to_afford, listing_id, country_code) AS INTEGER) AS rank,
       listing_id, title, region, work_hours_to_afford
FROM (SELECT listing_id, country_code, title, region, round_even((round_even((work_hours_to_afford) * 1000, 0) / 1000) * 100, 0) / 100 AS work_hours_to_afford
      FROM payoff WHERE current_price > 0)
ORDER BY work_hours_to_afford, listing_id, country_code LIMIT 20
