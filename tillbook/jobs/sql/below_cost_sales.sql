-- Sales whose net total is under their cost, per shop and product.
SELECT shop_id, product, count(*) AS lines, sum(l.quantity) AS quantity, sum(cost - net)::DOUBLE AS loss,
       max(sale_date) AS last_day
FROM ${valid_lines} l
WHERE product IS NOT NULL AND l.quantity > 0 AND net < cost
GROUP BY ALL
