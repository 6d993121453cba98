SELECT trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap FROM prices
UNION ALL
SELECT trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap
FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY ingested_at DESC, revision_id DESC) AS k
      FROM price_revisions) WHERE k = 1
