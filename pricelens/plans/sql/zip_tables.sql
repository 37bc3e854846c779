-- uses: games, subs
SELECT coalesce(g.pos, s.pos) AS pos, g.listing_id, g.title, g.region AS game_region, g.current_price,
       s.offer_id, s.platform, s.region AS sub_region, s.price
FROM (SELECT row_number() OVER (ORDER BY listing_id) AS pos, * FROM games) AS g
FULL OUTER JOIN (SELECT row_number() OVER (ORDER BY offer_id) AS pos, * FROM subs) AS s ON g.pos = s.pos
