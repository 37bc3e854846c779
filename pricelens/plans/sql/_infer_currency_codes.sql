SELECT l.listing_id, l.region, l.current_price, l.original_price,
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
FROM store_listings AS l
LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'default_currency') AS d ON d.key = l.region
