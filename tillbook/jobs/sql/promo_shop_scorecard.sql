-- Offers made, sold and kept per shop.
WITH lines AS ${company_lines},
offered AS (
    SELECT DISTINCT company, promo_ean, valid_from, valid_to, shelf_gross
    FROM promotions
    WHERE promo_ean IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND shelf_gross IS NOT NULL
), outcomes AS (
    SELECT s.company, s.shop_id, o.promo_ean,
           max(l.rounded_gross) <= round_even(o.shelf_gross * 100, 0) / 100 AS kept
    FROM (SELECT DISTINCT company, shop_id FROM lines) s
    LEFT JOIN offered o ON o.company = s.company
    LEFT JOIN (SELECT * FROM lines WHERE quantity > 0) l
           ON l.company = s.company AND l.shop_id = s.shop_id AND l.product = o.promo_ean
          AND l.sale_date BETWEEN o.valid_from AND o.valid_to
    GROUP BY s.company, s.shop_id, o.promo_ean, o.valid_from, o.valid_to, o.shelf_gross
)
SELECT company, shop_id, count(promo_ean) AS offers, count(kept) AS offers_sold,
       count(*) FILTER (kept) AS offers_kept, offers_kept / nullif(offers_sold, 0) AS kept_share
FROM outcomes
GROUP BY company, shop_id
