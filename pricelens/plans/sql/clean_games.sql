-- uses: games
SELECT * FROM games
