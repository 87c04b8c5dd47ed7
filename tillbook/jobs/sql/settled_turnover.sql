-- Turnover by the day's owner, over the merged lines of the files that are no copies.
WITH originals AS MATERIALIZED (SELECT * FROM shop_sales ANTI JOIN ${duplicate_deliveries} USING (source_file)),
merged AS MATERIALIZED (WITH shop_sales AS (SELECT * FROM originals) SELECT * FROM ${merge_resent_sales})
SELECT * FROM (WITH shop_sales AS (SELECT * FROM merged) SELECT * FROM ${turnover_as_of_company})
