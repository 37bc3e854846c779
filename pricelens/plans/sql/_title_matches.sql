-- uses: games
SELECT request_id, title, is_exact FROM (
    SELECT m.*, bool_or(m.is_exact) OVER (PARTITION BY m.request_id) AS any_exact
    FROM (SELECT q.request_id, t.title, lower(t.title) = q.lq AS is_exact
          FROM (SELECT request_id, lower(regexp_replace(query, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS lq FROM what_if_requests
                WHERE query IS NOT NULL AND regexp_replace(query, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '') AS q
          JOIN (SELECT DISTINCT title FROM games WHERE title IS NOT NULL) AS t
            ON contains(lower(t.title), q.lq)) AS m)
WHERE is_exact OR NOT any_exact
