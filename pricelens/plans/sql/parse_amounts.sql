SELECT offer_id, price, (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'US$', ''), 'CA$', ''), 'AU$', ''), 'NZ$', ''), 'SG$', ''), 'R$', ''), '₹', ''), '¥', ''), '€', ''), '£', ''), '$', ''), '₺', ''), '₱', ''), '₩', ''), 'Rp', ''), 'RM', ''), 'SAR', ''), 'AED', ''), 'EGP', ''), 'LBP', ''), 'CHF', ''), 'SEK', ''), 'NOK', ''), 'DKK', ''), 'PLN', ''), 'MXN', ''), 'ARS', ''), 'CLP', ''), 'COP', ''), 'PEN', ''), 'kr', ''), '₪', '') AS s1))) AS amount FROM plan_offers
