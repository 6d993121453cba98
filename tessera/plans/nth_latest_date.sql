SELECT max(CASE WHEN k = 240 THEN trade_date END) AS cutoff_date
FROM (SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS k
      FROM (SELECT DISTINCT trade_date FROM market_index WHERE index_name IN ('코스피', '코스닥')))
