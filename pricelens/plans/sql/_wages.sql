-- uses: usable_wages
SELECT w.country_code, w.hourly_wage_usd, w.year, m.value AS country_name
FROM usable_wages AS w
JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'country') AS m ON m.key = w.country_code
