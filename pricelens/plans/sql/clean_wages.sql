-- uses: wages
SELECT country_code, hourly_wage_usd, year, country_name FROM wages
