-- uses: rates
SELECT currency_code, exchange_rate FROM rates
