SELECT trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap FROM prices
UNION
SELECT trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap FROM price_revisions
