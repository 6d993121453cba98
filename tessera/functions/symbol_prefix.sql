SELECT symbol, 'A' || symbol AS stored_symbol, right('A' || symbol, 6) AS back
FROM (SELECT DISTINCT symbol FROM listings)
