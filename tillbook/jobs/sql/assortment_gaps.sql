-- Products that most sellers of a company sell, for each seller that does not.
WITH ranges AS (
    SELECT DISTINCT company, shop_id, product FROM ${company_lines} WHERE product IS NOT NULL AND quantity > 0
),
sellers AS (SELECT DISTINCT company, shop_id FROM ranges),
products AS (
    SELECT company, product, count(*) AS selling_shops,
           count(*) / (SELECT count(*) FROM sellers s WHERE s.company = r.company) AS reach
    FROM ranges r
    GROUP BY company, product
)
SELECT company, shop_id, product, selling_shops, reach
FROM sellers
JOIN products USING (company)
ANTI JOIN ranges USING (company, shop_id, product)
WHERE reach > 0.5
