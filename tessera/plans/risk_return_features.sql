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
w AS (SELECT trade_date, symbol,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS volatility_5,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_5,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_20,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS volatility_60,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_60,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) = 120 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) END AS volatility_120,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) = 120 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_120,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) = 240 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) END AS volatility_240,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) = 240 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_240,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) = 720 THEN stddev_samp(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) END AS volatility_720,
    CASE WHEN count(return_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) = 720 THEN (product(1 + return_pct / 100.0) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) - 1) * 100 END AS return_720
  FROM panel)
SELECT trade_date, symbol,
    volatility_5,
    CASE WHEN 1 + return_5 / 100.0 >= 0 THEN (pow(1 + return_5 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_5_ann,
    volatility_5 / sqrt(240.0) AS volatility_5_ann,
    (CASE WHEN 1 + return_5 / 100.0 >= 0 THEN (pow(1 + return_5 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_5 / sqrt(240.0), 0) AS sharpe_5,
    volatility_20,
    CASE WHEN 1 + return_20 / 100.0 >= 0 THEN (pow(1 + return_20 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_20_ann,
    volatility_20 / sqrt(240.0) AS volatility_20_ann,
    (CASE WHEN 1 + return_20 / 100.0 >= 0 THEN (pow(1 + return_20 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_20 / sqrt(240.0), 0) AS sharpe_20,
    volatility_60,
    CASE WHEN 1 + return_60 / 100.0 >= 0 THEN (pow(1 + return_60 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_60_ann,
    volatility_60 / sqrt(240.0) AS volatility_60_ann,
    (CASE WHEN 1 + return_60 / 100.0 >= 0 THEN (pow(1 + return_60 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_60 / sqrt(240.0), 0) AS sharpe_60,
    volatility_120,
    CASE WHEN 1 + return_120 / 100.0 >= 0 THEN (pow(1 + return_120 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_120_ann,
    volatility_120 / sqrt(240.0) AS volatility_120_ann,
    (CASE WHEN 1 + return_120 / 100.0 >= 0 THEN (pow(1 + return_120 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_120 / sqrt(240.0), 0) AS sharpe_120,
    volatility_240,
    CASE WHEN 1 + return_240 / 100.0 >= 0 THEN (pow(1 + return_240 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_240_ann,
    volatility_240 / sqrt(240.0) AS volatility_240_ann,
    (CASE WHEN 1 + return_240 / 100.0 >= 0 THEN (pow(1 + return_240 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_240 / sqrt(240.0), 0) AS sharpe_240,
    volatility_720,
    CASE WHEN 1 + return_720 / 100.0 >= 0 THEN (pow(1 + return_720 / 100.0, 240.0 / 720.0) - 1) * 100 END AS return_720_ann,
    volatility_720 / sqrt(240.0) AS volatility_720_ann,
    (CASE WHEN 1 + return_720 / 100.0 >= 0 THEN (pow(1 + return_720 / 100.0, 240.0 / 720.0) - 1) * 100 END) / NULLIF(volatility_720 / sqrt(240.0), 0) AS sharpe_720
FROM w
