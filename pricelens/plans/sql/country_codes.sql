-- uses: listed_codes
SELECT code, name FROM listed_codes
