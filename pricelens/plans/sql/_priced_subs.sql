-- uses: offers, rates
SELECT x.offer_id, x.batch_id, x.platform, x.region, x.currency, x.price_text, x.plan_type,
       x.scraped_ts, x.amount, x.code, x.rate, rl.rule_id,
       round_even((CASE WHEN rl.rule_id IS NOT NULL THEN rl.rule_price ELSE x.usd END) * 100, 0) / 100 AS price
FROM (
    SELECT x0.*, r.exchange_rate AS rate,
           CASE WHEN x0.platform = 'Arabesq' AND x0.plan_type = 'General' THEN 0.0
                WHEN x0.code = 'USD' THEN x0.amount
                WHEN r.exchange_rate IS NOT NULL AND r.exchange_rate <> 0 THEN x0.amount / r.exchange_rate
           END AS usd
    FROM (
        SELECT o.offer_id, o.batch_id, o.platform, o.region, o.currency, o.price AS price_text,
               o.plan_type, o.scraped_ts,
               (SELECT CASE WHEN s3 = '' OR s3 = '.' OR length(s3) - length(replace(s3, '.', '')) > 1 THEN NULL
                ELSE TRY_CAST(s3 AS DOUBLE) END
         FROM (SELECT regexp_replace(CASE WHEN position('.' IN s1) = 0
                                           AND length(s1) - length(replace(s1, ',', '')) = 1
                                           AND length(split_part(s1, ',', 2)) <= 2
                                      THEN replace(s1, ',', '.') ELSE s1 END, '[^0-9.]', '', 'g') AS s3
               FROM (SELECT replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(o.price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'US$', ''), 'CA$', ''), 'AU$', ''), 'NZ$', ''), 'SG$', ''), 'R$', ''), '₹', ''), '¥', ''), '€', ''), '£', ''), '$', ''), '₺', ''), '₱', ''), '₩', ''), 'Rp', ''), 'RM', ''), 'SAR', ''), 'AED', ''), 'EGP', ''), 'LBP', ''), 'CHF', ''), 'SEK', ''), 'NOK', ''), 'DKK', ''), 'PLN', ''), 'MXN', ''), 'ARS', ''), 'CLP', ''), 'COP', ''), 'PEN', ''), 'kr', ''), '₪', '') AS s1))) AS amount,
               CASE WHEN o.currency IS NULL THEN NULL ELSE coalesce(s.value, regexp_replace(o.currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS code
        FROM offers AS o
        LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'symbol') AS s
          ON s.key = regexp_replace(o.currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    ) AS x0
    LEFT JOIN rates AS r ON r.currency_code = x0.code
) AS x
LEFT JOIN (
    SELECT o2.offer_id, max(pr.rule_id) AS rule_id, arg_max(pr.price_usd, pr.rule_id) AS rule_price
    FROM offers AS o2
    JOIN price_rules AS pr
      ON pr.region = o2.region AND pr.plan_type = o2.plan_type
     AND (pr.platform IS NULL OR pr.platform = o2.platform)
    GROUP BY o2.offer_id
) AS rl ON rl.offer_id = x.offer_id
