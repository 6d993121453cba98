SELECT row_number() OVER (ORDER BY symbol ASC NULLS LAST, trade_date DESC NULLS LAST, market_cap DESC NULLS LAST) AS position,
       trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap
FROM prices
