SELECT market, CAST(row_number() OVER (ORDER BY market COLLATE C) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT market FROM listings WHERE market IS NOT NULL)
