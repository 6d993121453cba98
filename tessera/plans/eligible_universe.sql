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
)
SELECT * FROM elig
