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
),
w AS (SELECT trade_date, symbol, adj_close,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS close_ma_5,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS close_ma_20,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS close_ma_60,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) = 120 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) END AS close_ma_120,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) = 240 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) END AS close_ma_240,
    CASE WHEN count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) = 720 THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) END AS close_ma_720,
    CASE WHEN count(adj_high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) = 240 THEN max(adj_high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) END AS high_240,
    CASE WHEN count(adj_low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) = 240 THEN min(adj_low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) END AS low_240,
    CASE WHEN count(adj_high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) = 252 THEN max(adj_high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END AS high_252,
    CASE WHEN count(adj_low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) = 252 THEN min(adj_low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END AS low_252
  FROM panel)
SELECT trade_date,
       symbol,
       close_ma_5,
       close_ma_20,
       close_ma_60,
       close_ma_120,
       close_ma_240,
       close_ma_720,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_5)::DOUBLE, 0) AS close_ma_5_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_20)::DOUBLE, 0) AS close_ma_20_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_60)::DOUBLE, 0) AS close_ma_60_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_120)::DOUBLE, 0) AS close_ma_120_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_240)::DOUBLE, 0) AS close_ma_240_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((close_ma_720)::DOUBLE, 0) AS close_ma_720_disparity,
       high_240,
       high_252,
       low_240,
       low_252,
       100.0 * (adj_close)::DOUBLE / NULLIF((high_240)::DOUBLE, 0) AS high_240_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((high_252)::DOUBLE, 0) AS high_252_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((low_240)::DOUBLE, 0) AS low_240_disparity,
       100.0 * (adj_close)::DOUBLE / NULLIF((low_252)::DOUBLE, 0) AS low_252_disparity
FROM w
