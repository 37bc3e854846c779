-- uses: subs
SELECT platform, CAST(rank AS INTEGER) AS rank, offer_id, region, plan_type, price
FROM (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY price, offer_id) AS rank FROM subs WHERE price > 0)
WHERE rank <= 40
