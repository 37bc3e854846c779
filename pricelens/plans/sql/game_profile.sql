-- uses: title_matches, games
WITH r AS (SELECT m.request_id, g.* FROM title_matches AS m JOIN games AS g ON g.title = m.title),
os AS (SELECT request_id, list(platforms ORDER BY fid, platforms) AS os FROM (
         SELECT request_id, platforms, fid, row_number() OVER (PARTITION BY request_id ORDER BY fid, platforms) AS k
         FROM (SELECT request_id, platforms, min(listing_id) AS fid FROM r WHERE platforms IS NOT NULL
               GROUP BY request_id, platforms)) WHERE k <= 3 GROUP BY request_id)
SELECT a.request_id, a.title, a.regions, coalesce(os.os, []) AS os, a.avg_price, a.max_discount,
       CAST(length(a.title) AS INTEGER) AS title_len,
       CAST(len(regexp_extract_all(a.title, '[^\s]+')) AS INTEGER) AS word_count
FROM (SELECT request_id, arg_min(title, listing_id) AS title, count(DISTINCT region_name) AS regions,
             round_even(avg(CAST(current_price AS DECIMAL(18,2))) * 100, 0) / 100 AS avg_price,
             max(abs(discount)) AS max_discount
      FROM r GROUP BY request_id) AS a
LEFT JOIN os ON os.request_id = a.request_id
