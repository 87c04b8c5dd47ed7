-- Days on which a shop's most frequent price for a product changed.
WITH day_prices AS (
    SELECT shop_id, product, sale_date, unit_gross
    FROM ${valid_lines}
    WHERE product IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND unit_gross > 0
    GROUP BY shop_id, product, sale_date, unit_gross
    QUALIFY row_number() OVER (PARTITION BY shop_id, product, sale_date ORDER BY count(*) DESC, unit_gross DESC) = 1
)
SELECT *, lag(sale_date) OVER history AS previous_date, lag(unit_gross) OVER history AS previous_gross,
       (unit_gross - previous_gross) / previous_gross * 100 AS change_pct
FROM day_prices
WINDOW history AS (PARTITION BY shop_id, product ORDER BY sale_date)
QUALIFY unit_gross <> previous_gross
