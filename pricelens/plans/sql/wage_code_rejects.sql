-- uses: usable_wages
SELECT w.country_code, c.payloads, w.hourly_wage_usd
FROM usable_wages AS w
JOIN (SELECT country_code, count(*) AS payloads FROM wage_payloads WHERE request = 'indicator' GROUP BY country_code) AS c
  ON c.country_code = w.country_code
WHERE w.country_code NOT IN (SELECT key FROM code_maps WHERE kind = 'country')
