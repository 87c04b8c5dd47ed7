-- Lines sold above the lowest promotional price of their day.
WITH judged AS (
    SELECT company, shop_id, product AS promo_ean, sale_date, quantity, rounded_gross AS unit_gross,
           (SELECT round_even(min(p.shelf_gross) * 100, 0) / 100
            FROM promotions p
            WHERE p.company = l.company AND p.promo_ean = l.product
              AND l.sale_date BETWEEN p.valid_from AND p.valid_to) AS shelf_gross
    FROM ${company_lines} l
    WHERE quantity > 0
)
SELECT * FROM judged WHERE unit_gross > shelf_gross
