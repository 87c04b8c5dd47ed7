-- Net sales per day and per unit of each resource, by company and format.
SELECT company, shop_format, count(*) AS shop_days, sum(net)::DOUBLE AS net_total,
       net_total / shop_days AS net_per_day,
       (sum(net) FILTER (sales_area > 0))::DOUBLE / sum(sales_area) FILTER (sales_area > 0) AS net_per_area,
       (sum(net) FILTER (tills > 0))::DOUBLE / sum(tills) FILTER (tills > 0) AS net_per_till,
       (sum(net) FILTER (employees > 0))::DOUBLE / sum(employees) FILTER (employees > 0) AS net_per_employee
FROM ${shop_days}
JOIN shops USING (shop_id)
WHERE company IS NOT NULL AND shop_format IS NOT NULL
GROUP BY company, shop_format
