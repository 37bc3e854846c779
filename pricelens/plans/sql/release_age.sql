SELECT listing_id, release_date, CAST(coalesce(CASE WHEN regexp_full_match(release_date, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
              THEN datediff('day', CAST(try_strptime(release_date, '%d %b, %Y') AS DATE), DATE '2026-04-08') END, 0) AS INTEGER) AS days_since_release FROM store_listings
