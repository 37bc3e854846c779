-- uses: listings, rates
SELECT c.*,
       round_even((CASE WHEN c.current_code = 'USD' THEN (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(c.current_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '€', ''), '£', ''), '¥', ''), 'R$', ''), '₹', ''), '$', '') AS s1))) WHEN rc.exchange_rate IS NOT NULL AND rc.exchange_rate <> 0 THEN (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(c.current_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '€', ''), '£', ''), '¥', ''), 'R$', ''), '₹', ''), '$', '') AS s1))) / rc.exchange_rate END) * 100, 0) / 100 AS current_usd,
       round_even((CASE WHEN c.original_code = 'USD' THEN (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(c.original_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '€', ''), '£', ''), '¥', ''), 'R$', ''), '₹', ''), '$', '') AS s1))) WHEN ro.exchange_rate IS NOT NULL AND ro.exchange_rate <> 0 THEN (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(c.original_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '€', ''), '£', ''), '¥', ''), 'R$', ''), '₹', ''), '$', '') AS s1))) / ro.exchange_rate END) * 100, 0) / 100 AS original_usd
FROM (
    SELECT l.*, nullif(regexp_replace(regexp_replace(replace(replace(l.title, 'â„¢', ''), 'Â', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x00-\x7F]', '', 'g'), '') AS title_clean, CASE WHEN regexp_full_match(regexp_replace(replace(l.discount, '%', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(l.discount, '%', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS discount_value,
           CASE WHEN l.current_price IS NULL OR l.current_price = '' THEN NULL
         WHEN contains(l.current_price, '€') THEN 'EUR'
         WHEN contains(l.current_price, '£') THEN 'GBP'
         WHEN contains(l.current_price, '¥') THEN CASE WHEN l.region = 'CN' THEN 'CNY' ELSE 'JPY' END
         WHEN contains(l.current_price, 'R$') THEN 'BRL'
         WHEN contains(l.current_price, '₹') THEN 'INR'
         WHEN contains(l.current_price, '$') THEN CASE l.region WHEN 'CA' THEN 'CAD' WHEN 'AU' THEN 'AUD' WHEN 'NZ' THEN 'NZD'
              WHEN 'HK' THEN 'HKD' WHEN 'SG' THEN 'SGD' WHEN 'TW' THEN 'TWD' WHEN 'MX' THEN 'MXN' ELSE 'USD' END
         ELSE coalesce(d.value, 'USD') END AS current_code,
           CASE WHEN l.original_price IS NULL OR l.original_price = '' THEN NULL
         WHEN contains(l.original_price, '€') THEN 'EUR'
         WHEN contains(l.original_price, '£') THEN 'GBP'
         WHEN contains(l.original_price, '¥') THEN CASE WHEN l.region = 'CN' THEN 'CNY' ELSE 'JPY' END
         WHEN contains(l.original_price, 'R$') THEN 'BRL'
         WHEN contains(l.original_price, '₹') THEN 'INR'
         WHEN contains(l.original_price, '$') THEN CASE l.region WHEN 'CA' THEN 'CAD' WHEN 'AU' THEN 'AUD' WHEN 'NZ' THEN 'NZD'
              WHEN 'HK' THEN 'HKD' WHEN 'SG' THEN 'SGD' WHEN 'TW' THEN 'TWD' WHEN 'MX' THEN 'MXN' ELSE 'USD' END
         ELSE coalesce(d.value, 'USD') END AS original_code
    FROM listings AS l
    LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'default_currency') AS d ON d.key = l.region
    WHERE l.title IS NOT NULL AND regexp_replace(l.title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
) AS c
LEFT JOIN rates AS rc ON rc.currency_code = c.current_code
LEFT JOIN rates AS ro ON ro.currency_code = c.original_code
