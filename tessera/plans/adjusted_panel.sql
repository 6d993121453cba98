WITH mkt AS (
    SELECT trade_date,
           CASE WHEN index_name = '코스피' THEN 'KOSPI' ELSE 'KOSDAQ' END AS market,
           market_cap AS market_market_cap, traded_value AS market_traded_value, return_pct AS market_return,
           return_5 AS market_return_5, return_20 AS market_return_20, return_60 AS market_return_60, return_120 AS market_return_120, return_240 AS market_return_240, return_720 AS market_return_720
    FROM market_index WHERE index_name IN ('코스피', '코스닥')
),
rng AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM mkt),
elig AS (
    SELECT l.* FROM listings l, rng
    WHERE l.security_type = '주권' AND l.share_class = '보통주' AND l.par_value <> '무액면'
      AND l.market IN ('KOSPI', 'KOSDAQ') AND l.listing_date <= rng.hi AND l.trade_date >= rng.lo
),
bars AS (SELECT DISTINCT * FROM prices),
joined AS (
    SELECT e.trade_date, e.symbol, e.name, e.market, e.security_type, e.share_class, e.segment, e.listing_date,
           TRY_CAST(e.par_value AS BIGINT) AS par_value, e.listed_shares,
           b.open, b.high, b.low, b.close, b.change, b.return_pct, b.volume, b.traded_value, b.market_cap,
           m.market_market_cap, m.market_traded_value, m.market_return,
           m.market_return_5, m.market_return_20, m.market_return_60, m.market_return_120, m.market_return_240, m.market_return_720
    FROM elig e JOIN mkt m ON e.trade_date = m.trade_date AND e.market = m.market
    LEFT JOIN bars b ON e.trade_date = b.trade_date AND e.symbol = b.symbol
),
based AS (
    SELECT *, last_value(par_value) OVER (PARTITION BY symbol ORDER BY trade_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS adj_par_value
    FROM joined
),
panel AS (
    SELECT *, open * f AS adj_open, high * f AS adj_high, low * f AS adj_low, close * f AS adj_close,
           change * f AS adj_change, volume / f AS adj_volume, listed_shares / f AS adj_listed_shares
    FROM (SELECT *, adj_par_value::DOUBLE / NULLIF(par_value, 0)::DOUBLE AS f FROM based)
)
SELECT trade_date, symbol, name, market, security_type, share_class, segment, listing_date, par_value, adj_par_value,
       listed_shares, adj_listed_shares, open, high, low, close, change, adj_open, adj_high, adj_low, adj_close,
       adj_change, return_pct, volume, adj_volume, traded_value, market_cap, market_market_cap, market_traded_value,
       market_return
FROM panel
