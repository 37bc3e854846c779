-- uses: payoff
SELECT * FROM payoff
