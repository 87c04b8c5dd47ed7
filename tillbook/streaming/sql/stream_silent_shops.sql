-- Arrivals that were followed by more than 240 hours of silence.
SELECT shop_id, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY shop_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT shop_id, received_at FROM shop_sales)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM shop_sales)) > last_heard + INTERVAL 240 HOUR
