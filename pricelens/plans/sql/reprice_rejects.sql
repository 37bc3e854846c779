-- uses: priced_subs, priced_games
WITH dropped AS (
    SELECT 'subscriptions' AS dataset, offer_id AS record_id, code, amount FROM priced_subs WHERE price IS NULL
    UNION ALL
    SELECT 'games', p.listing_id, p.current_code, (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(p.current_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '€', ''), '£', ''), '¥', ''), 'R$', ''), '₹', ''), '$', '') AS s1)))
    FROM priced_games AS p WHERE p.current_usd IS NULL
)
SELECT d.dataset, d.record_id, d.code AS currency_code, round_even(d.amount / f.units_per_usd * 100, 0) / 100 AS price_usd
FROM dropped AS d JOIN fallback_rates AS f ON f.currency_code = d.code AND f.units_per_usd > 0
WHERE d.amount IS NOT NULL
