-- The lines of each shop-day's last correction.
SELECT * FROM resent_sales
WHERE sale_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY shop_id, sale_date ORDER BY received_at DESC, source_file DESC) = 1
