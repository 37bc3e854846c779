SELECT code, arg_min(name, (payload_id, i)) AS name
FROM (SELECT payload_id, i, json_extract_string(body, '$[1][' || i || '].id') AS code,
             json_extract_string(body, '$[1][' || i || '].name') AS name
      FROM (SELECT payload_id, body FROM wage_payloads
            WHERE request = 'countries' AND json_valid(body) AND json_type(body, '$[1]') = 'ARRAY') AS p,
           LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$[1]') AS BIGINT))) AS i))
WHERE code IS NOT NULL GROUP BY code
