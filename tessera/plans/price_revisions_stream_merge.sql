WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY ingested_at DESC, revision_id DESC) AS k
                   FROM price_revisions) WHERE k = 1)
SELECT DISTINCT p.* FROM prices p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.trade_date = p.trade_date AND l.symbol = p.symbol)
UNION ALL
SELECT trade_date, symbol, open, high, low, close, change, return_pct, volume, traded_value, market_cap FROM latest
