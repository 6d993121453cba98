SELECT trade_date, symbol, name, market, security_type, share_class, segment, listing_date, par_value, listed_shares
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS k FROM listings) WHERE k = 1
