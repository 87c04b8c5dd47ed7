-- The properly registered shops that have not left.
SELECT * FROM ${clean_shops} WHERE left_on IS NULL
