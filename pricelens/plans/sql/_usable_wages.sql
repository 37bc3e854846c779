-- uses: payload_values
SELECT country_code, arg_min(hourly_wage_usd, payload_id) AS hourly_wage_usd,
       arg_min(year, payload_id) AS year
FROM payload_values
WHERE country_code IS NOT NULL AND hourly_wage_usd > 0
GROUP BY country_code
