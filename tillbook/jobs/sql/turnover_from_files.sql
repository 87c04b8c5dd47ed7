-- Daily turnover of each delivered file.
WITH sales AS ${load_sales_files}
SELECT source_file, company, shop_id, sale_date,
       coalesce(sum(cost), 0)::DOUBLE AS cost_total,
       coalesce(sum(gross), 0)::DOUBLE AS gross_total,
       coalesce(sum(net), 0)::DOUBLE AS net_total
FROM ${priced_lines}
JOIN ${load_shop_registry} USING (shop_id)
WHERE is_valid AND company IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
