-- Counts of doubtful lines per shop.
SELECT shop_id, count(*) AS lines,
       count(*) - count(DISTINCT (ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date))
           AS repeated_lines,
       count(*) FILTER (sale_date IS NULL) AS undated_lines,
       count(*) FILTER (product IS NULL) AS bad_barcodes,
       count(*) FILTER (quantity + vat_rate + unit_cost + unit_gross + unit_net IS NULL) AS incomplete_lines,
       count(*) FILTER (quantity < 0) AS return_lines,
       count(*) FILTER (abs(unit_net * (1 + vat_rate / 100) - unit_gross) > 0.02) AS vat_mismatches
FROM ${all_lines}
GROUP BY shop_id
