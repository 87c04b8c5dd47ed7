-- Daily turnover per company and shop.
SELECT company, shop_id, sale_date,
       coalesce(sum(cost), 0)::DOUBLE AS cost_total,
       coalesce(sum(gross), 0)::DOUBLE AS gross_total,
       coalesce(sum(net), 0)::DOUBLE AS net_total
FROM ${company_lines}
WHERE sale_date IS NOT NULL
GROUP BY ALL
