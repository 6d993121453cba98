WITH base AS (
    SELECT * FROM listings
    WHERE security_type = '주권' AND share_class = '보통주' AND market IN ('KOSPI', 'KOSDAQ'))
SELECT trade_date, symbol, par_value FROM base
WHERE symbol NOT IN (SELECT symbol FROM base WHERE par_value = '무액면')
