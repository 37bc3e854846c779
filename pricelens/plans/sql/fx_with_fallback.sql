-- uses: shown_quotes
WITH q AS (SELECT code AS currency_code, round_even(CAST(trim(quote) AS DOUBLE) * 100, 0) / 100 AS exchange_rate
           FROM shown_quotes WHERE regexp_full_match(trim(quote), '[0-9]+(\.[0-9]+)?'))
SELECT currency_code, exchange_rate, 'quote' AS source FROM q WHERE exchange_rate <> 0
UNION ALL
SELECT currency_code, round_even(units_per_usd * 100, 0) / 100, 'fallback' FROM fallback_rates
WHERE currency_code NOT IN (SELECT currency_code FROM q WHERE exchange_rate <> 0)
