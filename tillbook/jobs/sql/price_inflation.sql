-- Price indices over the products that a shop sold in two months running, without mistyped prices.
WITH plausible AS (
    SELECT *, median(unit_gross) OVER (PARTITION BY product) AS usual
    FROM ${valid_lines}
    WHERE quantity > 0 AND unit_gross > 0 AND sale_date IS NOT NULL
    QUALIFY unit_gross <= 3 * usual AND 3 * unit_gross >= usual
), prices AS (
    SELECT shop_id, product, month, sum(unit_gross * quantity) / sum(quantity) AS price, sum(quantity) AS sold
    FROM plausible
    GROUP BY ALL
)
SELECT s.company, n.month, count(*) AS matched_prices,
       100 * sum(n.price * o.sold) / sum(o.price * o.sold) AS laspeyres,
       100 * sum(n.price * n.sold) / sum(o.price * n.sold) AS paasche,
       sqrt(laspeyres * paasche) AS fisher
FROM prices n
JOIN prices o ON o.shop_id = n.shop_id AND o.product = n.product AND o.month = n.month - INTERVAL 1 MONTH
JOIN (SELECT DISTINCT shop_id, company FROM shops WHERE company IS NOT NULL) s ON s.shop_id = n.shop_id
GROUP BY s.company, n.month
