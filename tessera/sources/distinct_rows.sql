SELECT DISTINCT symbol, name, market FROM listings
