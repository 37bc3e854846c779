SELECT payload_id, country_code, value, year,
       round_even((value / 2080.0) * 100, 0) / 100 AS hourly_wage_usd
FROM (
    SELECT p.payload_id, p.country_code,
           arg_min(CAST(json_extract(p.recs, '$[' || i.i || '].value') AS DOUBLE), i.i)
               FILTER (WHERE json_type(p.recs, '$[' || i.i || '].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')) AS value,
           arg_min(TRY_CAST(json_extract_string(p.recs, '$[' || i.i || '].date') AS INTEGER), i.i)
               FILTER (WHERE json_type(p.recs, '$[' || i.i || '].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')) AS year
    FROM (SELECT payload_id, country_code,
                 CASE WHEN json_valid(body) AND json_type(body, '$[1]') = 'ARRAY' THEN json_extract(body, '$[1]') END AS recs
          FROM wage_payloads WHERE request = 'indicator') AS p
    LEFT JOIN LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(p.recs), 0) AS BIGINT))) AS i) AS i ON TRUE
    GROUP BY p.payload_id, p.country_code) AS v
