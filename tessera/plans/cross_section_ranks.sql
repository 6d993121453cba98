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
bars AS (SELECT DISTINCT p.* FROM prices p, rng
         WHERE p.symbol IN (SELECT symbol FROM elig) AND p.trade_date BETWEEN rng.lo AND rng.hi)
SELECT trade_date, symbol,
       CASE WHEN market_cap IS NOT NULL THEN (rank() OVER (PARTITION BY trade_date ORDER BY market_cap)
            + count(market_cap) OVER (PARTITION BY trade_date ORDER BY market_cap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 END AS cap_rank,
       CASE WHEN market_cap IS NOT NULL THEN (rank() OVER (PARTITION BY trade_date ORDER BY market_cap)
            + count(market_cap) OVER (PARTITION BY trade_date ORDER BY market_cap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
            / count(market_cap) OVER (PARTITION BY trade_date) END AS cap_rank_pct,
       CASE WHEN traded_value IS NOT NULL THEN (rank() OVER (PARTITION BY trade_date ORDER BY traded_value)
            + count(traded_value) OVER (PARTITION BY trade_date ORDER BY traded_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 END AS value_rank,
       CASE WHEN traded_value IS NOT NULL THEN (rank() OVER (PARTITION BY trade_date ORDER BY traded_value)
            + count(traded_value) OVER (PARTITION BY trade_date ORDER BY traded_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
            / count(traded_value) OVER (PARTITION BY trade_date) END AS value_rank_pct
FROM bars
