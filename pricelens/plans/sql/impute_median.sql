-- uses: games
SELECT listing_id, original_price, coalesce(original_price, (SELECT median(original_price) FROM games)) AS original_filled FROM games
