-- Daily turnover with the first and last month in which its lines arrived.
SELECT shop_id, sale_date, count(*) AS lines,
       coalesce(sum(cost), 0)::DOUBLE AS cost_total,
       coalesce(sum(gross), 0)::DOUBLE AS gross_total,
       coalesce(sum(net), 0)::DOUBLE AS net_total,
       date_trunc('month', min(received_at))::DATE AS first_run,
       date_trunc('month', max(received_at))::DATE AS last_run
FROM ${valid_lines}
WHERE sale_date IS NOT NULL
GROUP BY ALL
