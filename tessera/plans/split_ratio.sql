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
bounds AS (
    SELECT DISTINCT series_id, n_rows, CAST(floor(n_rows * 0.7::DOUBLE) AS BIGINT) AS n_train,
           CAST(floor(n_rows * 0.2::DOUBLE) AS BIGINT) AS n_test FROM indexed),
ranges AS (
    SELECT series_id, 'train' AS split, 0 AS lo, n_train AS hi FROM bounds
    UNION ALL SELECT series_id, 'val', greatest(n_train - 96, 0), n_rows - n_test FROM bounds
    UNION ALL SELECT series_id, 'test', greatest(n_rows - n_test - 96, 0), n_rows FROM bounds),
splits AS (SELECT x.*, r.split FROM indexed x JOIN ranges r ON x.series_id = r.series_id AND x.i >= r.lo AND x.i < r.hi)
SELECT series_id, ts, split, i FROM splits
