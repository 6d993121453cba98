WITH e AS (
    SELECT symbol, trade_date, TRY_CAST(par_value AS BIGINT) AS par FROM listings
    WHERE security_type = '주권' AND share_class = '보통주' AND par_value <> '무액면' AND market IN ('KOSPI', 'KOSDAQ')),
agg AS (
    SELECT symbol, arg_max(par, trade_date) AS new_par,
           arg_max(par, trade_date) FILTER (WHERE trade_date <= DATE '2020-06-30') AS stored_par
    FROM e GROUP BY symbol HAVING max(trade_date) > DATE '2020-06-30')
SELECT symbol, new_par, stored_par, CASE WHEN stored_par IS NULL THEN 'new' ELSE 'par_change' END AS reason
FROM agg WHERE stored_par IS NULL OR stored_par IS DISTINCT FROM new_par
