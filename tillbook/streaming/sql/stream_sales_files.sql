-- What each shop has delivered once all files have arrived.
SELECT shop_id, count(DISTINCT source_file) AS files, count(*) AS lines, count(DISTINCT sale_date) AS days,
       min(sale_date) AS first_day, max(sale_date) AS last_day
FROM ${load_sales_files}
GROUP BY shop_id
