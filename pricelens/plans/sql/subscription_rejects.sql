-- uses: priced_subs
SELECT offer_id, CASE WHEN amount IS NULL THEN 'no_amount' ELSE 'no_rate' END AS reason, code, price_text AS price
FROM priced_subs WHERE price IS NULL
