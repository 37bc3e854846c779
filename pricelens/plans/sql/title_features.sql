-- uses: games
SELECT listing_id, title, CAST(coalesce(length(title), 0) AS INTEGER) AS title_len,
       CAST(coalesce(len(regexp_extract_all(title, '[^\s]+')), 0) AS INTEGER) AS word_count,
       CAST(coalesce(regexp_matches(title, '[0-9]'), FALSE) AS INTEGER) AS has_number,
       CAST(coalesce(contains(title, ':'), FALSE) AS INTEGER) AS has_colon,
       CAST(coalesce(contains(title, ':'), FALSE) AS INTEGER) AS has_subtitle
FROM games WHERE original_price > 0
