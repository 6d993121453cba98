WITH idx AS (
    SELECT trade_date, CASE WHEN index_name = '코스피' THEN 'KOSPI' ELSE 'KOSDAQ' END AS market,
           close AS index_close, return_pct AS index_return, volume AS index_volume,
           traded_value AS index_value, market_cap AS index_cap
    FROM market_index WHERE index_name IN ('코스피', '코스닥')),
common AS (
    SELECT trade_date, symbol, market, par_value FROM listings
    WHERE security_type = '주권' AND share_class = '보통주' AND market IN ('KOSPI', 'KOSDAQ')),
joined AS (SELECT * FROM idx JOIN common USING (trade_date, market)),
kept AS (SELECT * FROM joined WHERE symbol NOT IN (SELECT symbol FROM joined WHERE par_value = '무액면')),
bars AS (SELECT DISTINCT * FROM prices),
p AS (
    SELECT k.*, TRY_CAST(k.par_value AS BIGINT) AS par, b.close, b.return_pct, b.volume, b.traded_value, b.market_cap
    FROM kept k LEFT JOIN bars b ON k.trade_date = b.trade_date AND k.symbol = b.symbol),
f AS (
    SELECT *, (last_value(par) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))::DOUBLE / NULLIF(par, 0)::DOUBLE AS f
    FROM p)
SELECT trade_date, symbol, CAST(CASE market WHEN 'KOSDAQ' THEN 0 WHEN 'KOSPI' THEN 1 END AS INTEGER) AS market_code,
       index_close, index_return, index_volume, index_value, index_cap, par AS par_value,
       close * f AS adj_close, return_pct, volume / f AS adj_volume, traded_value, market_cap
FROM f
