-- uses: infer_currency_codes
SELECT listing_id, 'current' AS kind, current_price AS price_text, current_code AS code FROM infer_currency_codes
UNION ALL
SELECT listing_id, 'original' AS kind, original_price AS price_text, original_code AS code FROM infer_currency_codes
