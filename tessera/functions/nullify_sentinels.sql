SELECT series_id, ts,
       CASE WHEN isnan(hv_load) OR isinf(hv_load) THEN NULL ELSE hv_load END AS hv_load,
       CASE WHEN isnan(hv_reactive) OR isinf(hv_reactive) THEN NULL ELSE hv_reactive END AS hv_reactive,
       CASE WHEN isnan(mv_load) OR isinf(mv_load) THEN NULL ELSE mv_load END AS mv_load,
       CASE WHEN isnan(mv_reactive) OR isinf(mv_reactive) THEN NULL ELSE mv_reactive END AS mv_reactive,
       CASE WHEN isnan(lv_load) OR isinf(lv_load) THEN NULL ELSE lv_load END AS lv_load,
       CASE WHEN isnan(lv_reactive) OR isinf(lv_reactive) THEN NULL ELSE lv_reactive END AS lv_reactive,
       CASE WHEN isnan(oil_temp) OR isinf(oil_temp) THEN NULL ELSE oil_temp END AS oil_temp
FROM meter_series
