SELECT currency_code, exchange_rate FROM (
    SELECT code AS currency_code, arg_min(r, quote_id) AS exchange_rate
    FROM (SELECT quote_id, code, round_even((CAST(q AS DOUBLE)) * 100, 0) / 100 AS r
          FROM (SELECT quote_id, code, regexp_replace(quote, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS q FROM fx_quotes)
          WHERE regexp_full_match(q, '[0-9]+(\.[0-9]+)?'))
    WHERE r <> 0
    GROUP BY code) AS rr
UNION ALL
SELECT 'USD', 1.0 WHERE NOT EXISTS (
    SELECT 1 FROM fx_quotes
    WHERE code = 'USD' AND regexp_full_match(regexp_replace(quote, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
      AND round_even((CAST(regexp_replace(quote, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)) * 100, 0) / 100 <> 0)
