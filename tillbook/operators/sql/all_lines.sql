-- Every stored sales line with its totals.
WITH sales AS (SELECT * FROM shop_sales)
SELECT * FROM ${priced_lines}
