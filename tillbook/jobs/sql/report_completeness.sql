-- Every reporting shop on every reported date.
WITH lines AS (SELECT DISTINCT company, shop_id, sale_date FROM ${company_lines} WHERE sale_date IS NOT NULL),
grid AS (
    SELECT * FROM (SELECT max(company) AS company, shop_id FROM lines GROUP BY shop_id),
                  (SELECT DISTINCT sale_date FROM lines)
)
SELECT grid.company, shop_id, sale_date, count(lines.company)::INT AS reported
FROM grid
LEFT JOIN lines USING (shop_id, sale_date)
GROUP BY ALL
