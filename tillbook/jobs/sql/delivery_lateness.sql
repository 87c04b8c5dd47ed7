-- Delay of each shop's days, per month.
WITH shop_days AS (
    SELECT shop_id, sale_date, max(received_at)::DATE - sale_date AS delay, count(DISTINCT source_file) AS files
    FROM shop_sales
    WHERE sale_date IS NOT NULL
    GROUP BY shop_id, sale_date
)
SELECT shop_id, date_trunc('month', sale_date)::DATE AS month, count(*)::INT AS days,
       (count(*) FILTER (delay > 10))::INT AS late_days, (count(*) FILTER (files > 1))::INT AS split_days,
       avg(delay) AS mean_delay, max(delay)::INT AS max_delay
FROM shop_days
GROUP BY ALL
