-- Each shop and promotion with the shop's lines of the product while the promotion ran.
WITH lines AS ${company_lines}
SELECT p.*, s.shop_id, l.rounded_gross AS unit_gross, l.sale_date, l.shop_id IS NOT NULL AS sold
FROM promotions p
JOIN (SELECT DISTINCT company, shop_id FROM lines) s ON s.company = p.company
LEFT JOIN lines l ON l.company = s.company AND l.shop_id = s.shop_id AND l.product = p.promo_ean
                 AND l.sale_date BETWEEN p.valid_from AND p.valid_to
