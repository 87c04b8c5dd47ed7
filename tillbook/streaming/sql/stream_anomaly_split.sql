-- The anomaly table once all lines have arrived.
SELECT shop_id, ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date, source_file, received_at,
       gross::DOUBLE AS gross_total
FROM ${all_lines}
WHERE NOT is_valid
