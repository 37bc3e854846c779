-- uses: listed_codes, payload_values
WITH first_payload AS (
    SELECT country_code, min(payload_id) AS payload_id
    FROM wage_payloads WHERE request = 'indicator' GROUP BY country_code
), per_code AS (
    SELECT f.country_code AS code,
           CASE WHEN v.hourly_wage_usd > 0 THEN v.hourly_wage_usd END AS hourly_wage_usd,
           CASE WHEN v.hourly_wage_usd > 0 THEN v.year END AS year
    FROM first_payload AS f JOIN payload_values AS v ON v.payload_id = f.payload_id
)
SELECT c.code, p.hourly_wage_usd, p.year
FROM listed_codes AS c LEFT JOIN per_code AS p ON p.code = c.code
