WITH clean AS (
    SELECT series_id, ts,
           avg(CASE WHEN isnan(hv_load) OR isinf(hv_load) THEN NULL ELSE hv_load END) AS hv_load,
           avg(CASE WHEN isnan(hv_reactive) OR isinf(hv_reactive) THEN NULL ELSE hv_reactive END) AS hv_reactive,
           avg(CASE WHEN isnan(mv_load) OR isinf(mv_load) THEN NULL ELSE mv_load END) AS mv_load,
           avg(CASE WHEN isnan(mv_reactive) OR isinf(mv_reactive) THEN NULL ELSE mv_reactive END) AS mv_reactive,
           avg(CASE WHEN isnan(lv_load) OR isinf(lv_load) THEN NULL ELSE lv_load END) AS lv_load,
           avg(CASE WHEN isnan(lv_reactive) OR isinf(lv_reactive) THEN NULL ELSE lv_reactive END) AS lv_reactive,
           avg(CASE WHEN isnan(oil_temp) OR isinf(oil_temp) THEN NULL ELSE oil_temp END) AS oil_temp
    FROM meter_series GROUP BY series_id, ts),
indexed AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, count(*) OVER (PARTITION BY series_id) AS n_rows
    FROM clean)
SELECT series_id, ts, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) // 15 AS INTEGER) AS minute_bucket
FROM clean
