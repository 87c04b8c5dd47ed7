-- The sales lines after all corrections.
SELECT * FROM shop_sales ANTI JOIN resent_sales USING (shop_id, sale_date)
UNION ALL
SELECT * FROM ${winning_lines}
