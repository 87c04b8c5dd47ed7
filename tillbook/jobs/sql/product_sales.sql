-- Sales per company, month and product.
SELECT company, month, product, count(*) AS lines, count(DISTINCT shop_id) AS shops,
       coalesce(sum(quantity) FILTER (quantity > 0), 0) AS sold_quantity,
       coalesce(sum(cost), 0)::DOUBLE AS cost_total,
       coalesce(sum(gross), 0)::DOUBLE AS gross_total,
       coalesce(sum(net), 0)::DOUBLE AS net_total,
       (gross_total - cost_total) / nullif(gross_total, 0) * 100 AS margin_pct
FROM ${company_lines}
WHERE sale_date IS NOT NULL AND product IS NOT NULL
GROUP BY company, month, product
