-- The good records of the drop folder.
SELECT * EXCLUDE (is_good) FROM ${sales_records} WHERE is_good
