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
    FROM clean),
st AS (SELECT series_id,
           min(hv_load) AS hv_load_lo, max(hv_load) AS hv_load_hi,
           min(hv_reactive) AS hv_reactive_lo, max(hv_reactive) AS hv_reactive_hi,
           min(mv_load) AS mv_load_lo, max(mv_load) AS mv_load_hi,
           min(mv_reactive) AS mv_reactive_lo, max(mv_reactive) AS mv_reactive_hi,
           min(lv_load) AS lv_load_lo, max(lv_load) AS lv_load_hi,
           min(lv_reactive) AS lv_reactive_lo, max(lv_reactive) AS lv_reactive_hi,
           min(oil_temp) AS oil_temp_lo, max(oil_temp) AS oil_temp_hi
    FROM clean GROUP BY series_id)
SELECT c.series_id, c.ts,
       (hv_load - hv_load_lo) / NULLIF(hv_load_hi - hv_load_lo, 0) AS hv_load,
       (hv_reactive - hv_reactive_lo) / NULLIF(hv_reactive_hi - hv_reactive_lo, 0) AS hv_reactive,
       (mv_load - mv_load_lo) / NULLIF(mv_load_hi - mv_load_lo, 0) AS mv_load,
       (mv_reactive - mv_reactive_lo) / NULLIF(mv_reactive_hi - mv_reactive_lo, 0) AS mv_reactive,
       (lv_load - lv_load_lo) / NULLIF(lv_load_hi - lv_load_lo, 0) AS lv_load,
       (lv_reactive - lv_reactive_lo) / NULLIF(lv_reactive_hi - lv_reactive_lo, 0) AS lv_reactive,
       (oil_temp - oil_temp_lo) / NULLIF(oil_temp_hi - oil_temp_lo, 0) AS oil_temp
FROM clean c JOIN st USING (series_id)
