-- Turnover at three levels, per month and overall.
SELECT CASE grouping(company, shop_id) WHEN 0 THEN 'shop' WHEN 1 THEN 'company' ELSE 'network' END AS level,
       company, shop_id, month, count(DISTINCT shop_id) AS shops,
       coalesce(sum(cost), 0)::DOUBLE AS cost_total,
       coalesce(sum(gross), 0)::DOUBLE AS gross_total,
       coalesce(sum(net), 0)::DOUBLE AS net_total
FROM ${company_lines}
WHERE sale_date IS NOT NULL
GROUP BY ROLLUP (company, shop_id), ROLLUP (month)
HAVING count(*) > 0
