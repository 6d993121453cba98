SELECT max(trade_date) AS max_trade_date, min(trade_date) AS min_trade_date,
       max(ingested_at) AS max_ingested_at, min(ingested_at) AS min_ingested_at
FROM price_revisions
