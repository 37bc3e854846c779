-- uses: aff
SELECT * FROM aff
