-- Anomalies per shop.
SELECT shop_id, count(*) AS lines, count(*) FILTER (NOT is_valid) AS anomalies,
       (sum(gross) FILTER (NOT is_valid))::DOUBLE AS anomaly_gross, max(gross)::DOUBLE AS largest_gross,
       count(DISTINCT sale_date) - count(DISTINCT sale_date) FILTER (is_valid) AS lost_days
FROM ${all_lines}
GROUP BY shop_id
HAVING anomalies > 0
