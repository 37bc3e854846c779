-- uses: payoff
SELECT listing_id, country_code, title, region, round_even((current_price) * 100, 0) / 100 AS current_price,
       round_even((original_price) * 100, 0) / 100 AS original_price, round_even((discount_pct) * 100, 0) / 100 AS discount_pct,
       round_even((hourly_wage_usd) * 100, 0) / 100 AS hourly_wage_usd, round_even((round_even((work_hours_to_afford) * 1000, 0) / 1000) * 100, 0) / 100 AS work_hours_to_afford,
       round_even((play_hours_to_payoff) * 100, 0) / 100 AS play_hours_to_payoff, round_even((savings_usd) * 100, 0) / 100 AS savings_usd, days_since_release
FROM payoff WHERE current_price > 0
