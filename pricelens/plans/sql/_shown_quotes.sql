SELECT code, arg_min(quote, quote_id) AS quote FROM fx_quotes WHERE code <> 'USD' AND trim(quote) <> '' GROUP BY code
UNION ALL SELECT 'USD', '1'
