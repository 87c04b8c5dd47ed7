-- Net sales of each shop and day with a valid line.
SELECT shop_id, sale_date, coalesce(sum(net), 0) AS net
FROM ${valid_lines}
WHERE sale_date IS NOT NULL
GROUP BY ALL
