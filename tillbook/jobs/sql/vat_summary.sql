-- Net, gross and VAT per shop, month and rate.
SELECT shop_id, month, vat_rate, count(*) AS lines, sum(net)::DOUBLE AS net_total,
       sum(gross)::DOUBLE AS gross_total, sum(gross - net)::DOUBLE AS vat_total
FROM ${valid_lines}
WHERE sale_date IS NOT NULL AND gross IS NOT NULL AND net IS NOT NULL
GROUP BY ALL
