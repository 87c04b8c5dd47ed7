-- All properly registered shops.
SELECT * FROM ${clean_shops}
