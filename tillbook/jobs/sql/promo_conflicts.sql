-- Days with several shelf prices in force for one company and product.
WITH in_force AS (
    SELECT company, promo_ean, shelf_gross,
           unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY))::DATE AS day
    FROM promotions
    WHERE company IS NOT NULL AND promo_ean IS NOT NULL
), conflicts AS (
    SELECT company, promo_ean, day, count(DISTINCT shelf_gross)::INT AS prices,
           min(shelf_gross) AS lowest_gross, max(shelf_gross) AS highest_gross
    FROM in_force
    GROUP BY ALL
    HAVING prices >= 2
)
SELECT c.*, count(l.shop_id) AS lines
FROM conflicts c
LEFT JOIN ${company_lines} l ON l.company = c.company AND l.product = c.promo_ean AND l.sale_date = c.day
GROUP BY ALL
