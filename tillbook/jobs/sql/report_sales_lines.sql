-- Every line with its company, rounded values, margin and status.
SELECT s.company, l.shop_id, l.ean,
       round_even(l.quantity * 100, 0) / 100 + 0.0 AS quantity,
       round_even(l.vat_rate * 100, 0) / 100 + 0.0 AS vat_rate,
       round_even(l.unit_cost * 100, 0) / 100 + 0.0 AS unit_cost,
       l.rounded_gross AS unit_gross,
       round_even(l.unit_net * 100, 0) / 100 + 0.0 AS unit_net,
       l.sale_date, l.cost::DOUBLE AS cost_total, l.net::DOUBLE AS net_total, l.gross::DOUBLE AS gross_total,
       round_even((l.unit_gross * l.quantity - l.unit_cost * l.quantity)
                  / nullif(l.unit_gross * l.quantity, 0) * 100 * 100, 0) / 100 + 0.0 AS margin_pct,
       CASE WHEN l.is_valid THEN 'valid' ELSE 'anomaly' END AS status
FROM ${all_lines} l
LEFT JOIN shops s USING (shop_id)
