SELECT trade_date, symbol, coalesce(segment, '') AS segment_key FROM listings
