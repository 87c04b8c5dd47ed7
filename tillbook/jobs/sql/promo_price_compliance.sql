-- Lines at, below and above the shelf price, per distinct promotion and shop.
WITH lines AS ${company_lines},
counts AS (
    SELECT p.*, s.shop_id,
           count(*) FILTER (l.rounded_gross = round_even(p.shelf_gross * 100, 0) / 100) AS lines_at,
           count(*) FILTER (l.rounded_gross < round_even(p.shelf_gross * 100, 0) / 100) AS lines_below,
           count(*) FILTER (l.rounded_gross > round_even(p.shelf_gross * 100, 0) / 100) AS lines_above
    FROM (SELECT DISTINCT * FROM promotions) p
    JOIN (SELECT DISTINCT company, shop_id FROM lines) s ON s.company = p.company
    LEFT JOIN lines l ON l.company = s.company AND l.shop_id = s.shop_id AND l.product = p.promo_ean
                     AND l.sale_date BETWEEN p.valid_from AND p.valid_to
    GROUP BY ALL
)
SELECT *, (lines_at + lines_below) / nullif(lines_at + lines_below + lines_above, 0) AS kept_share FROM counts
