-- uses: title_matches
SELECT request_id, title, is_exact FROM title_matches
