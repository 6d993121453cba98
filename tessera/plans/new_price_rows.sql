SELECT r.revision_id, r.trade_date, r.symbol, r.open, r.high, r.low, r.close, r.change, r.return_pct,
       r.volume, r.traded_value, r.market_cap
FROM price_revisions r
WHERE NOT EXISTS (
    SELECT 1 FROM prices p
    WHERE p.trade_date IS NOT DISTINCT FROM r.trade_date AND p.symbol IS NOT DISTINCT FROM r.symbol
      AND p.open IS NOT DISTINCT FROM r.open AND p.high IS NOT DISTINCT FROM r.high
      AND p.low IS NOT DISTINCT FROM r.low AND p.close IS NOT DISTINCT FROM r.close
      AND p.change IS NOT DISTINCT FROM r.change AND p.return_pct IS NOT DISTINCT FROM r.return_pct
      AND p.volume IS NOT DISTINCT FROM r.volume AND p.traded_value IS NOT DISTINCT FROM r.traded_value
      AND p.market_cap IS NOT DISTINCT FROM r.market_cap)
