SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS day_index
FROM (SELECT DISTINCT trade_date FROM market_index WHERE index_name IN ('코스피', '코스닥'))
