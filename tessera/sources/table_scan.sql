SELECT DISTINCT trade_date, symbol, market, par_value FROM listings
WHERE market = 'KOSDAQ' AND par_value != '무액면' AND trade_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
