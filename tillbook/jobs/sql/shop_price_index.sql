-- What each shop charged against the same lines at network prices.
WITH lines AS (
    SELECT * FROM ${valid_lines}
    WHERE product IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND unit_gross > 0
), network AS (
    SELECT product, month, sum(unit_gross * quantity) / sum(quantity) AS network_price
    FROM lines
    GROUP BY ALL
    HAVING count(DISTINCT shop_id) >= 3
)
SELECT shop_id, month, count(DISTINCT product) AS products,
       100 * sum(unit_gross * quantity) / sum(network_price * quantity) AS price_index
FROM lines
JOIN network USING (product, month)
GROUP BY ALL
