-- uses: spellings
SELECT * FROM spellings
