-- Least squares of log quantity on log price, per product.
WITH fits AS (
    SELECT product, count(*) AS lines, regr_slope(ln(quantity), ln(unit_gross)) AS slope,
           regr_intercept(ln(quantity), ln(unit_gross)) AS level, corr(ln(quantity), ln(unit_gross)) ^ 2 AS fit
    FROM ${valid_lines}
    WHERE product IS NOT NULL AND quantity > 0 AND unit_gross > 0
    GROUP BY product
    HAVING count(*) >= 30 AND count(DISTINCT unit_gross) >= 2 AND count(DISTINCT quantity) >= 2
)
SELECT product, lines, if(abs(slope) <= 1e-12, 0, slope) AS elasticity,
       if(abs(level) <= 1e-12, 0, level) AS intercept, if(fit <= 1e-12, 0, fit) AS r_squared
FROM fits
