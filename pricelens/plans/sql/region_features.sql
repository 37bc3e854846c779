-- uses: aff
SELECT region, avg(price) AS avg_price, median(price) AS median_price, coalesce(stddev_samp(price), 0) AS std_price,
       arg_min(hourly_wage_usd, (offer_id, country_code)) AS wage, avg(hours_to_afford) AS avg_hours,
       count(DISTINCT platform) AS platforms
FROM aff GROUP BY region
