-- Each offer against each shop's lowest price of the 30 days before.
WITH offers AS (
    SELECT company, promo_ean, valid_from, min(shelf_gross) AS shelf_gross
    FROM promotions
    WHERE shelf_gross IS NOT NULL
    GROUP BY ALL
)
SELECT o.company, o.promo_ean, o.valid_from, l.shop_id, o.shelf_gross, min(l.unit_gross) AS prior_gross,
       (prior_gross - o.shelf_gross) / prior_gross * 100 AS discount_pct
FROM offers o
JOIN ${company_lines} l
  ON l.company = o.company AND l.product = o.promo_ean AND o.valid_from - l.sale_date BETWEEN 1 AND 30
WHERE l.quantity > 0 AND l.unit_gross > 0
GROUP BY o.company, o.promo_ean, o.valid_from, l.shop_id, o.shelf_gross
