-- Lines priced over three times off their product's monthly median.
SELECT shop_id, product, sale_date, quantity, unit_gross, median(unit_gross) OVER peers AS median_gross
FROM ${all_lines}
WHERE product IS NOT NULL AND sale_date IS NOT NULL AND unit_gross > 0
WINDOW peers AS (PARTITION BY product, month)
QUALIFY count(*) OVER peers >= 20 AND (unit_gross > 3 * median_gross OR 3 * unit_gross < median_gross)
