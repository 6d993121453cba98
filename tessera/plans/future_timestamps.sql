SELECT series_id, CAST(k AS INTEGER) AS step,
       CASE WHEN contains(series_id, '-q') THEN last_ts + k * INTERVAL 15 MINUTE ELSE last_ts + k * INTERVAL 1 HOUR END AS ts
FROM (SELECT series_id, max(ts) AS last_ts FROM meter_series GROUP BY series_id), range(1, 25) t(k)
