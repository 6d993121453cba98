WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY ingested_at DESC, revision_id DESC) AS k
                   FROM price_revisions) WHERE k = 1)
SELECT (SELECT count(*) FROM prices WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS n_bar_rows,
       (SELECT count(*) FROM cur) AS n_current_keys,
       (SELECT count(close) FROM cur) AS n_current_close
