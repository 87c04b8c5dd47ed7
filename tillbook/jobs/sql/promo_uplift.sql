-- Quantity per trading day during each promotion and in the 14 days before it.
WITH periods AS (
    SELECT DISTINCT company, promo_ean, valid_from, valid_to
    FROM promotions
    WHERE company IS NOT NULL AND promo_ean IS NOT NULL AND valid_from <= valid_to
), sums AS (
    SELECT p.*,
           coalesce(sum(quantity) FILTER (product = promo_ean AND quantity > 0 AND sale_date >= valid_from), 0)
               AS promo_quantity,
           coalesce(sum(quantity) FILTER (product = promo_ean AND quantity > 0 AND sale_date < valid_from), 0)
               AS base_quantity,
           (count(DISTINCT sale_date) FILTER (sale_date >= valid_from))::INT AS promo_days,
           (count(DISTINCT sale_date) FILTER (sale_date < valid_from))::INT AS base_days
    FROM periods p
    LEFT JOIN ${company_lines} l ON l.company = p.company AND l.sale_date BETWEEN p.valid_from - 14 AND p.valid_to
    GROUP BY ALL
)
SELECT *, (promo_quantity / nullif(promo_days, 0)) / nullif(base_quantity / nullif(base_days, 0), 0) AS uplift
FROM sums
